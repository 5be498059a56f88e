"""Operators for preparing text corpora: tokens, duplicates, leaks, quality signals."""
