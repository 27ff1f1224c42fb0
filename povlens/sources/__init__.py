"""Scans, sinks and raw-schema checks."""
