"""Readers and writers of the incident, geocode and grid tables."""
