"""Reusable DataFrame operators over station-keyed daily data."""
