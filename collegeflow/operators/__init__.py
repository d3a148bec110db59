"""DataFrame-in, DataFrame-out transformations built from Spark's own expressions."""
