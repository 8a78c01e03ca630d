"""Document quality classification using gradient-boosted trees over text statistics."""
