"""Customer identity resolution and grouping."""
