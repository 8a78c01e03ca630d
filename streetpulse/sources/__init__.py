"""Data sources: message tables, subscriptions, API snapshots and archives."""
