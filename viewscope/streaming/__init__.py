"""Structured Streaming jobs over landing folders, run until what has landed is processed."""
