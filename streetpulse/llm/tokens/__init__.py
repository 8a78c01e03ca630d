"""Tokenize texts, then pack the ids into training sequences or store them in compressed files."""
