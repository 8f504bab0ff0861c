"""Author analytics: reposts, replies, influence and manipulation."""
