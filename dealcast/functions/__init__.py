"""Column expressions for row-level rules, using Spark's built-in functions."""
