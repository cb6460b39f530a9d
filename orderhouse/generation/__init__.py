"""Deterministic warehouse data generation at any scale. Values depend only on the row number."""
