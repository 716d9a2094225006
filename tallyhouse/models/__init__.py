"""DataFrame transformations that build the star schema, and its data quality checks."""
