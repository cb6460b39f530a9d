"""Incrementally maintain tables from streams with late, duplicate and out-of-order records.

Each function here returns a stream writer that is ready to start, with its checkpoint inside the
output folder. No watermarks are used, so late records are never dropped.
"""
