"""Tests for the streetpulse library."""
