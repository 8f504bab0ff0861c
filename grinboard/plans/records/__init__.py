"""Validate, route, export and archive individual records."""
