"""Reusable DataFrame operators: ordered runs across time buckets, as-of joins, graph components, top-k."""
