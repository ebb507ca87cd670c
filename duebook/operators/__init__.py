"""General-purpose DataFrame operations that tolerate key skew."""
