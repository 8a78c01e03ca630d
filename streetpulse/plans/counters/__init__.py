"""Reports on the bike and scooter counters."""
