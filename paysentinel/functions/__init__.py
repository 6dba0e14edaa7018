"""Column-level helpers: time arithmetic, report text and predicate trees."""
