"""Column expressions and the caller-supplied function surface."""
