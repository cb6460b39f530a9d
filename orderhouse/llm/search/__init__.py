"""Exact top-k search by inner product, with MaxScore over sharded postings."""

from orderhouse.llm.search.sharding import quantised, top_k

__all__ = ["quantised", "top_k"]
