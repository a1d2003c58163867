"""Column expressions for text, statuses, wall-clock time and exact rounding."""
