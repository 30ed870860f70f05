"""Column expressions: name keys, accent folding, title case and bands."""
