"""Structured Streaming versions of the post jobs."""
