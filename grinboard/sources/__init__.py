"""Readers for the stored tables, the raw feed and replays of archived input."""
