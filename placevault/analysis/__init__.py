"""Read-only analyses of place data. Each takes DataFrames and returns a DataFrame."""
