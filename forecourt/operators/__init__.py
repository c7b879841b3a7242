"""Domain-agnostic DataFrame operations that tolerate key skew."""
