"""Structured Streaming jobs over the ratings table and the delivered rating lines."""
