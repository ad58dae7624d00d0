"""Column expressions: field splitting, lenient times, flag words and tokens."""
