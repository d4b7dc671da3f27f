"""Column expressions: lenient parsing, flags, ratios and CSV text."""
