"""Column expressions for JSON, numbers, timestamps and geometry. All run inside the JVM."""
