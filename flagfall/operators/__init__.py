"""DataFrame transformations that build the data lake tables, and reusable skew-safe operators."""
