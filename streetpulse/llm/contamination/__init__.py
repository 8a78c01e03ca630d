"""Detect benchmark contamination: documents that quote or paraphrase benchmark items."""
