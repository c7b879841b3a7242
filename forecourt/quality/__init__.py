"""Data quality: raw table profiling and reports on data excluded by cleaning rules and marts."""
