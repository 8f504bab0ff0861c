"""Tests for the grinboard library."""
