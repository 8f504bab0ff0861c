"""Models trained on statuses and their human ratings."""
