"""Reports on road congestion."""
