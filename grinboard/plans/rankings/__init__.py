"""Hashtag leaderboards per hour, per sliding window and per day."""
