"""Column expressions for timestamps, smile counts, hashtags, words and typed JSON values."""
