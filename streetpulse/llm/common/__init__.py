"""Shared corpus utilities: vectorized word splitting, bounded batches and skew-resistant joins."""
