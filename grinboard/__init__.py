"""Rank hashtags by the smile counts of their messages, in batch and streaming."""

__version__ = "0.1.0"
