"""Structured Streaming jobs over landing pages and the outcome log."""
