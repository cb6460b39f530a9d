"""Incremental token counting that avoids re-encoding entire documents after edits."""

from orderhouse.llm.tokens.counting import apply_edits, attach_edits, count_tokens
from orderhouse.llm.tokens.encoder import Vocabulary

__all__ = ["Vocabulary", "apply_edits", "attach_edits", "count_tokens"]
