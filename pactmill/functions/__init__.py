"""Column expressions, and the NumPy and Arrow helpers that run inside tasks."""
