"""Column expressions: labels, text clean-up, UTC time buckets, probability lists."""
