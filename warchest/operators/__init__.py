"""Reusable DataFrame operators: copies, current records, numbering, thinning, masking, leak scan."""
