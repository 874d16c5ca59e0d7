"""DataFrame transformations. They take and return DataFrames and do not write to tables."""
