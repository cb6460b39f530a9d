"""Split text at pre-token boundaries and count the byte-level BPE tokens in each segment."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE vocabularies. Tokens never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches positions that are always pre-token boundaries, regardless of the surrounding text.
SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=\p{P})"
)
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
MAX_DIRECT_SEGMENT_LENGTH = 100_000


class Vocabulary(NamedTuple):
    """The contents of a `.tiktoken` rank file and the target tree leaf size in code points."""

    rank_file: bytes
    leaf_chars: int = 256


class Encoder:
    """A BPE tokenizer, created once per task."""

    def __init__(self, vocabulary: Vocabulary):
        entries = map(bytes.split, vocabulary.rank_file.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self.leaf_chars = max(1, vocabulary.leaf_chars)

    def leaves(self, text: str, min_chars: int) -> Iterator[tuple[int, int]]:
        """Yield (code points, tokens) per segment. All but the last have at least `min_chars`."""
        start = 0
        encode = self._encoding(PRE_TOKEN_PATTERN).encode_ordinary
        while start < len(text):
            boundary = SAFE_SPLIT_PATTERN.search(text, start + min_chars)
            segment = text[start : boundary and boundary.start()]
            if len(segment) <= MAX_DIRECT_SEGMENT_LENGTH:
                yield len(segment), len(encode(segment))
            else:
                encode_pre_token = self._encoding(r"(?s).+").encode_ordinary
                pre_tokens = regex.findall(PRE_TOKEN_PATTERN, segment)
                yield len(segment), sum(
                    len(encode_pre_token(pre_token)) for pre_token in pre_tokens
                )
            start += len(segment)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "counting",
                pat_str=pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._encodings[pattern]
