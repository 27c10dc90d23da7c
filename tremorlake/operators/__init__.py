"""DataFrame transformations. They don't depend on paths or table names, and only write intermediate results."""
