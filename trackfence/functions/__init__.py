"""Column expressions for geometry, timestamps and labels, using only built-in Spark functions."""
