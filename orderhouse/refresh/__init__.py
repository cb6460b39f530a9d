"""Apply a change feed of inserts and deletes to orders and line items.

Refresh sets are applied in ascending order, with inserts before deletes within a set. An insert is
skipped if its key already exists, duplicate inserts within a set are resolved by the lowest
`record_id`, and deleting an order cascades to its line items. No job here loops over the sets: a
key's final state depends only on its own records, so any number of sets takes one pass over the
tables.
"""
