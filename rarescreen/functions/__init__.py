"""Column expressions for missing values, deterministic sampling, vectors and special functions."""
