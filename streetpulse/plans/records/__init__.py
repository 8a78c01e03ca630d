"""Batch feed processing: documents, rejected messages and geometry reprojection."""
