"""Exact Jaccard similarity join on word shingles, and near-duplicate removal built on it."""

from orderhouse.llm.jaccard.join import drop_near_duplicates, near_duplicates
from orderhouse.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicates"]
