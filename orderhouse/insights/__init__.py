"""Approximate aggregations, clustering and ML models over a loaded warehouse."""
