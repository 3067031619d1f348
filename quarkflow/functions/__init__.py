"""Column expressions: keyed draws, label casts, score extraction, thresholds and F1."""
