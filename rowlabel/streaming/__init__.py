"""Structured Streaming versions of the order jobs."""
