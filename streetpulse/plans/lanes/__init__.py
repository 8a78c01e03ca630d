"""Reports on the bike-lane network."""
