"""Read-only topic reports that take DataFrames and return a single DataFrame."""
