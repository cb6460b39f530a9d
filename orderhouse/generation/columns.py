"""Deterministic synthetic columns for keyed tables: grammar-based text and weighted categories."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.draws import state_at, uniform, weighted_token
from orderhouse.generation.vocabulary import (
    VocabularyEntry,
    Vocabulary,
    VocabularyError,
)

# Map each grammar symbol to the vocabulary list it is sampled from.
PHRASE_LISTS = {"NP": "noun_phrases", "VP": "verb_phrases"}
WORD_LISTS = {
    "N": "nouns",
    "V": "verbs",
    "J": "adjectives",
    "D": "adverbs",
    "P": "prepositions",
    "X": "auxiliaries",
    "T": "terminators",
}
# Per-symbol overrides for the default word template, which adds a leading space.
WORD_TEMPLATES = {"P": " {} the", "T": "{}"}

SENTENCE_POOL_SIZE = 2**14
MAX_BROADCAST_CHARS = 2**25
CATEGORY_SEED = 1140279430

GrammarRules = Mapping[str, Sequence[VocabularyEntry]]


def with_category(
    df: DataFrame,
    output_col: str,
    key_col: str,
    entries: Sequence[tuple[str, int]],
    seed: int = CATEGORY_SEED,
) -> DataFrame:
    """Add a category sampled by weight using the integer `key_col`; null if no weight is > 0."""
    choices = [(token, weight) for token, weight in entries if weight > 0]
    if not choices:
        return df.withColumn(output_col, F.lit(None).cast("string"))
    sample = uniform(seed, 1, sum(weight for _, weight in choices), "category_state")
    return (
        df.withColumn("category_state", state_at(F.col(key_col)))
        .withColumn(output_col, weighted_token(sample, choices))
        .drop("category_state")
    )


def with_text(
    df: DataFrame,
    output_col: str,
    key_cols: Sequence[str],
    shortest: int,
    longest: int,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Add a random substring of a generated passage, `shortest` to `longest` characters long.

    A hash of the key columns and output column name determines the passage, length and offset.
    The number of sentences in the passage pool is independent of the table size.
    """
    if not 0 <= shortest <= longest:
        raise ValueError(f"{shortest} to {longest} is not a range of text lengths")
    passages_df, passage_count = _build_passages(df.sparkSession, vocabulary, longest)

    def sample_int(salt: int, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("text_hash", F.lit(salt)), upper_bound).cast("int")

    start = 1 + sample_int(2, F.col("passage_length") - F.col("text_length") + 1)
    return (
        df.withColumn("text_hash", F.xxhash64(F.lit(output_col), *key_cols))
        .withColumn("passage_no", F.col("text_hash").bitwiseAND(passage_count - 1))
        .withColumn("text_length", shortest + sample_int(1, longest - shortest + 1))
        .join(passages_df, "passage_no")
        .withColumn(
            output_col, F.substr("passage", start, "text_length").cast("string")
        )
        .drop("text_hash", "text_length", *passages_df.columns)
    )


def _build_passages(
    spark: SparkSession, vocabulary: Vocabulary, min_length: int
) -> tuple[DataFrame, int]:
    """Return passages of at least `min_length` characters and their count (a power of two)."""
    levels = _build_grammar(vocabulary)
    min_sentence_len = _sentence_length_bound(levels, min)
    max_sentence_len = _sentence_length_bound(levels, max)
    if min_sentence_len == 0:
        raise VocabularyError("the grammar allows an empty sentence")
    sentences_per_passage = 1 << (min_length // min_sentence_len).bit_length()
    passage_count = max(1, SENTENCE_POOL_SIZE // sentences_per_passage)
    symbols = F.array_repeat(F.lit("S"), sentences_per_passage)
    for depth, rules in enumerate(levels[:-1]):
        symbols = F.split(F.concat_ws(" ", _expand(symbols, rules, depth)), " ")
    text = F.concat_ws("", _expand(symbols, levels[-1], len(levels)))
    if all(word.isascii() for entries in levels[-1].values() for word, _ in entries):
        # Binary values can be sliced directly by offset; strings need a per-character scan.
        text = text.cast("binary")
    passages_df = (
        spark.range(0, passage_count, numPartitions=4)
        .select(F.col("id").alias("passage_no"))
        .withColumn("passage", text)
        .withColumn("passage_length", F.length("passage"))
    )
    can_broadcast = (
        passage_count * sentences_per_passage * max_sentence_len <= MAX_BROADCAST_CHARS
    )
    return passages_df.hint("broadcast" if can_broadcast else "merge"), passage_count


def _build_grammar(vocabulary: Vocabulary) -> list[GrammarRules]:
    """Build the production rules for sentences, phrases and words, in that order."""

    def get_patterns(name: str) -> list[VocabularyEntry]:
        return [
            VocabularyEntry(" ".join(text.split()), weight)
            for text, weight in vocabulary.choices(name)
        ]

    def format_words(symbol: str, name: str) -> list[VocabularyEntry]:
        template = WORD_TEMPLATES.get(symbol, " {}")
        return [
            VocabularyEntry(template.format(word), weight)
            for word, weight in vocabulary.choices(name)
        ]

    return [
        {"S": get_patterns("sentences")},
        {symbol: get_patterns(name) for symbol, name in PHRASE_LISTS.items()},
        {symbol: format_words(symbol, name) for symbol, name in WORD_LISTS.items()},
    ]


def _sentence_length_bound(
    levels: Sequence[GrammarRules], agg_fn: Callable[[Iterable[int]], int]
) -> int:
    """Return the shortest (`min`) or longest (`max`) sentence length that the grammar allows."""
    *pattern_levels, word_rules = levels
    lengths = {
        symbol: agg_fn(len(word) for word, _ in entries)
        for symbol, entries in word_rules.items()
    }
    try:
        for rules in reversed(pattern_levels):
            lengths |= {
                symbol: agg_fn(
                    sum(lengths[part] for part in text.split(" "))
                    for text, _ in entries
                )
                for symbol, entries in rules.items()
            }
    except KeyError as error:
        raise VocabularyError(f"the grammar cannot expand the symbol {error}") from None
    return lengths["S"]


def _expand(symbols: Column, rules: GrammarRules, depth: int) -> Column:
    """Replace each symbol that has a production rule with an expansion sampled by weight."""

    def expand_symbol(symbol: Column, index: Column) -> Column:
        position_hash = F.xxhash64("passage_no", F.lit(depth), index)
        expansions = []
        for name, entries in rules.items():
            sample = 1 + F.pmod(position_hash, sum(weight for _, weight in entries))
            expansions.append(F.when(symbol == name, weighted_token(sample, entries)))
        return F.coalesce(*expansions, symbol)

    return F.transform(symbols, expand_symbol)
