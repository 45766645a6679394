"""The hockey jobs: each function takes input DataFrames (or a warehouse)
and returns a DataFrame, leaving the action to the caller."""
