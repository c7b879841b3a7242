"""Customer addresses: upserts, change history, parsing and standardization."""
