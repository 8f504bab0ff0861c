"""Retry-safe sinks: files, batch logs and updatable tables."""
