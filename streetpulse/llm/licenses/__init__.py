"""Detect license mentions and notices in documents."""
