"""Extract word shape and repetition features from a batch of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderhouse.llm.arrays import EncodedWords, to_byte_buffer, group_indices, mix64

# Character classes. STOP is sentence-ending punctuation and PAUSE is other common punctuation.
CLASSES = LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = range(6)
SENTENCE_TERMINATORS = ".!?…。！？"
INNER_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡，、"
SHORT_WORD_LENGTH = 3
# A word counts as a repeat (`is_echo`) if it matches any of this many preceding words.
REPETITION_WINDOW = 3


class TextFeatures:
    """Word-level features for a batch of texts.

    `classes` holds character class counts per distinct word. The other arrays are per occurrence.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = EncodedWords.of(texts)
        self.classes = _count_char_classes(words.vocabulary)
        self.hashes = words.hashes()
        self.is_echo = np.zeros(len(words.codes), bool)
        for lag in range(1, REPETITION_WINDOW + 1):
            self.is_echo |= self.earlier(self.hashes, lag) == self.hashes
        trigram_hashes = mix64(words.owner.view(np.uint64))
        for lag in range(3):
            trigram_hashes = mix64(trigram_hashes + self.earlier(self.hashes, lag))
        self.ends_known_phrase = pd.Index(trigram_hashes).duplicated()

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return `values` lagged by `lag` words within each text, padded with 0."""
        shifted = np.roll(values, lag)
        shifted[:lag] = 0
        shifted[self.words.owner != np.roll(self.words.owner, lag)] = 0
        return shifted

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the per-text metrics used by the labellers."""
        words, class_counts = self.words, self.classes
        pair_codes, unique_pairs = pd.factorize(
            words.owner * len(words.vocabulary) + words.codes
        )
        term_freqs, (text_indices, word_codes) = np.bincount(pair_codes), np.divmod(
            unique_pairs, max(1, len(words.vocabulary))
        )
        word_counts = np.maximum(words.counts, 1)

        def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices, term_freqs * vocab_values[word_codes], len(word_counts)
            )

        word_lengths = class_counts.sum(axis=1)
        letter_counts = class_counts[:, LOWER] + class_counts[:, UPPER]
        is_plain = (
            letter_counts
            + np.minimum(class_counts[:, STOP] + class_counts[:, PAUSE], 1)
            == word_lengths
        )
        total_letters = sum_per_text(letter_counts)
        total_chars = np.maximum(sum_per_text(word_lengths), 1)
        return {
            "letters": total_letters / total_chars,
            "symbols": sum_per_text(class_counts[:, SYMBOL]) / total_chars,
            "capitals": sum_per_text(class_counts[:, UPPER])
            / np.maximum(total_letters, 1),
            "letterless_words": sum_per_text(letter_counts == 0) / word_counts,
            "plain_words": sum_per_text((letter_counts > 0) & is_plain) / word_counts,
            "short_words": sum_per_text(
                (letter_counts > 0) & (word_lengths <= SHORT_WORD_LENGTH)
            )
            / word_counts,
            "stops": sum_per_text(class_counts[:, STOP]) / word_counts,
            "echoes": np.bincount(words.owner[self.is_echo], minlength=len(word_counts))
            / word_counts,
            "repeated_phrases": (
                np.bincount(
                    words.owner[self.ends_known_phrase], minlength=len(word_counts)
                )
                / word_counts
            ),
            "variety": np.log1p(np.bincount(text_indices, minlength=len(word_counts)))
            / np.log1p(word_counts),
        }

    def features(self, num_buckets: int) -> list[np.ndarray]:
        """Return three hashed features per word: unigram, word shape bigram and repetition flags."""
        is_short = self.classes.sum(axis=1) <= SHORT_WORD_LENGTH
        vocab_shapes = (
            2 * (np.minimum(self.classes, 2) @ 3 ** np.array(CLASSES)) + is_short
        )
        word_shapes = vocab_shapes.view(np.uint64)[self.words.codes]
        repeat_flags = (2 * self.is_echo + self.ends_known_phrase).view(np.uint64)
        feature_hashes = (
            self.hashes,
            mix64((word_shapes << 32) + self.earlier(word_shapes, 1)),
            mix64(repeat_flags),
        )
        return [(hashes % num_buckets).view(np.int64) for hashes in feature_hashes]


def _count_char_classes(vocabulary: pa.Array) -> np.ndarray:
    text = to_byte_buffer(vocabulary)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    codes, unique_code_points = pd.factorize(code_points)
    char_classes = np.array(
        [_classify_char(chr(code_point)) for code_point in unique_code_points], np.int64
    )[codes]
    flat_indices = (
        group_indices(pc.utf8_length(vocabulary).to_numpy()) * len(CLASSES)
        + char_classes
    )
    return np.bincount(flat_indices, minlength=len(vocabulary) * len(CLASSES)).reshape(
        -1, len(CLASSES)
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    return (
        STOP
        if character in SENTENCE_TERMINATORS
        else PAUSE if character in INNER_PUNCTUATION else SYMBOL
    )
