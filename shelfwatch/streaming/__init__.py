"""Structured Streaming jobs that update tables incrementally as price rows and feed documents arrive."""
