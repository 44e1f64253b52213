"""Structured Streaming forms of the social job and of the hourly mention counts."""
