"""Structured Streaming jobs that process trip messages and newly arrived files."""
