"""Column expressions: casts, text patterns, wall-clock times, keys and JSON values."""
