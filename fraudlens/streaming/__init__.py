"""Structured Streaming forms of the dedup, window, feature and scoring jobs."""
