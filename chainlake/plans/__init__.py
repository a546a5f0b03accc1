"""Table jobs of the chain: each function maps input DataFrames to one table."""
