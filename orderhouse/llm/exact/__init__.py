"""Exact deduplication using a Cuckoo filter index."""

from orderhouse.llm.exact.index import DigestIndex, drop_copies, find_copies

__all__ = ["DigestIndex", "drop_copies", "find_copies"]
