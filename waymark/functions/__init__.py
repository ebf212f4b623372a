"""Column expressions for JSON, numbers, text and time, using Spark's built-in functions."""
