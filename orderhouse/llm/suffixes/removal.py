"""Select candidate suffixes for ranking and remove repeated substrings from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.arrays import to_byte_buffer, to_list_array, split_text_batches
from orderhouse.llm.documents import ROW_KEY, keyed_texts, join_texts
from orderhouse.llm.suffixes.doubling import find_repeated_windows
from orderhouse.llm.suffixes.minimizers import minimizer_runs
from orderhouse.llm.tasks import map_texts
from orderhouse.operators.frames import with_computed_once
from orderhouse.operators.joins import join_salted
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.storage.workspace import release_shuffles, stage

SPANS = "array<struct<start: int, end: int>>"
TEXT_DDL = "doc_id bigint, text_hash bigint, n_bytes int, sha256 string"
SKETCH_DDL = f"{TEXT_DDL}, minimizers array<bigint>, starts array<int>"


def remove_repeats(
    docs: DataFrame, window: int = 200, seed: int = 50, family_limit: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for each row.
    `kept` is binary because a span can end inside a multi-byte character. Matches may overlap or
    occur within a single text, but never cross text boundaries. Null text is treated as empty, and
    duplicate rows count as repeats of each other.

    `seed` is the initial prefix length in bytes, and `family_limit` is the maximum number of
    positions that one task ranks together. Both affect performance only, never the result.
    """
    if min(window, seed) < 1:
        raise ValueError("the window and the seed must be at least one byte long")
    sketches = stage(_sketch_texts(keyed_texts(docs), window), "sketches")
    metadata = sketches.drop("minimizers", "starts")
    duplicates = _find_exact_duplicates(metadata)
    deduplicated = join_with_prefilter(
        sketches, duplicates.filter("text_no != first"), ["text_no"], "left_anti"
    )

    candidate_spans = _merge_runs_into_spans(
        _find_candidate_runs(deduplicated, window), window
    )
    candidate_spans = stage(candidate_spans.join(metadata, "text_no"), "suspect_spans")
    release_shuffles(docs.sparkSession)
    segments = stage(_explode_spans(join_texts(candidate_spans, docs)), "stretches")
    release_shuffles(docs.sparkSession)
    repeats = find_repeated_windows(segments, window, min(seed, window), family_limit)

    full_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(SPANS)
    partial_spans = _merge_runs_into_spans(repeats, window).join(
        metadata.join(duplicates, "text_no", "left_anti"), "text_no"
    )
    removed_spans = partial_spans.select(*ROW_KEY, "spans").union(
        duplicates.select(*ROW_KEY, full_span).distinct()
    )
    removed_spans = stage(removed_spans, "removed")
    release_shuffles(docs.sparkSession)
    return _remove_spans(
        join_with_prefilter(keyed_texts(docs), removed_spans, ROW_KEY, "left")
    )


def _sketch_texts(texts: DataFrame, window: int) -> DataFrame:
    """Assign an id to each text of at least `window` bytes and compute its minimizer runs."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            runs = minimizer_runs(
                *to_byte_buffer(batch["text"]), window, gram=(window + 1) // 2
            )
            counts = np.bincount(runs.owner, minlength=len(batch))
            yield (
                batch.drop_columns("text")
                .append_column("minimizers", to_list_array(runs.minimizer, counts))
                .append_column(
                    "starts", to_list_array(runs.start.astype(np.int32), counts)
                )
            )

    return (
        texts.withColumns(
            {"n_bytes": F.octet_length("text"), "sha256": F.sha2("text", 256)}
        )
        .filter(F.col("n_bytes") >= window)
        .transform(map_texts, compute_sketches, SKETCH_DDL)
        .withColumn("text_no", F.monotonically_increasing_id())
    )


def _find_exact_duplicates(metadata: DataFrame) -> DataFrame:
    """Find duplicate texts, whose content is removed in full. Only the `first` copy is ranked."""
    hash_groups = metadata.groupBy("sha256").agg(
        F.min("text_no"), F.count("*").alias("copies")
    )
    first_occurrences = (
        hash_groups.filter("copies > 1").drop("copies").toDF("copied", "first")
    )
    return stage(
        join_salted(metadata, first_occurrences, "sha256", "copied").drop(
            "sha256", "copied"
        ),
        "copies",
    )


def _find_candidate_runs(sketches: DataFrame, window: int) -> DataFrame:
    """Return runs with a repeated minimizer. All other windows are unique and need no ranking."""
    bounds = F.array_append("starts", F.col("n_bytes") - window + 1).alias("bounds")
    runs = sketches.select("text_no", "minimizers", bounds).select(
        "text_no", "bounds", F.posexplode("minimizers").alias("run", "minimizer")
    )
    counts = runs.groupBy("minimizer").count()
    repeated_minimizers = stage(counts.filter("count > 1").drop("count"), "recurring")
    start = F.expr("bounds[run]")
    end = F.expr("bounds[run + 1]")
    runs = runs.select(
        "text_no", "minimizer", start.alias("start"), (end - start).alias("length")
    )
    return join_with_prefilter(runs, repeated_minimizers, ["minimizer"], "left_semi")


def _merge_runs_into_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge the windows of disjoint runs into maximal byte `spans` for each `text_no`."""
    window_spec = Window.partitionBy("text_no").orderBy("start")
    return (
        runs.select(
            "text_no", "start", F.expr(f"start + length + {window - 1}").alias("end")
        )
        .withColumn(
            "opens", F.col("start") > F.lag("end", default=-1).over(window_spec)
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("text_no", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_no")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _explode_spans(texts: DataFrame) -> DataFrame:
    """Return one row per span, with its bytes in `content`."""

    def extract_segment(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            _slice_bytes(span.start, span.end).alias("content"),
        )

    segments = _with_bytes(texts).select(
        "text_no", F.inline(F.transform("spans", extract_segment))
    )
    return segments.dropDuplicates(["text_no", "start"])


def _remove_spans(texts: DataFrame) -> DataFrame:
    spans = F.col("spans")
    size = F.octet_length("bytes")

    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        return _slice_bytes(start, F.coalesce(F.get(spans, index).start, size)).cast(
            "string"
        )

    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap)
    return _with_bytes(
        texts.withColumn("spans", F.coalesce(spans, F.array().cast(SPANS)))
    ).select(
        "doc_id",
        size.cast("bigint").alias("n_bytes"),
        "spans",
        F.array_join(gaps, "").cast("binary").alias("kept"),
    )


def _with_bytes(texts: DataFrame) -> DataFrame:
    """Add a `bytes` column, computed once so that the cast does not copy the text for each span."""
    return with_computed_once(texts, "bytes", F.col("text").cast("binary"))


def _slice_bytes(start: Column, end: Column) -> Column:
    return F.col("bytes").substr(start + 1, end - start)
