"""Column expressions: time arithmetic, strict number and JSON parsing, wire formats."""
