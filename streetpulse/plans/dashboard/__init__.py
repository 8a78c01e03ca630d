"""Serving tables for the dashboard map."""
