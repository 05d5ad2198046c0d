"""Column expressions: keys, geometry and winner ordering."""
