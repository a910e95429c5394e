"""DataFrame transformations. These return DataFrames and do not publish tables."""
