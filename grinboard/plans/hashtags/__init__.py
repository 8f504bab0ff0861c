"""Hashtag activity over time and relationships between hashtags."""
