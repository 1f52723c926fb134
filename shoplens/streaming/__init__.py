"""Structured Streaming jobs over landing folders of raw files."""
