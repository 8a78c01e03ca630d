"""Jobs that maintain stored tables: upserts, merges, retention, replays and backfills."""
