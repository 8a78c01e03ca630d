"""Skew-resistant DataFrame operators for the reports. None concentrates a hot key in one task."""
