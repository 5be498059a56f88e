"""Column expressions: strict parsing, locations, names, transfer rules."""
