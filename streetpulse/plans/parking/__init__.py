"""Reports on public bike parking."""
