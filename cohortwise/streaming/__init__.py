"""Extracts as Structured Streaming queries over arriving files."""
