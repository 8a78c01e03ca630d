"""Data quality reports on feed content, latency and completeness."""
