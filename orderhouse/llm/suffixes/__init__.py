"""Exact substring deduplication, using prefix doubling to find long repeated byte strings."""

from orderhouse.llm.suffixes.removal import remove_repeats

__all__ = ["remove_repeats"]
