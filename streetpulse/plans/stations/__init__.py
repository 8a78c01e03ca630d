"""Reports on the bike-share stations."""
