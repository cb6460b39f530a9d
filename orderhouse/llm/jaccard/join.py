"""Jaccard self-join: deduplicate sets, group candidates, compare tiles and find components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.documents import ROW_KEY, keyed_texts, exclude_doc_ids
from orderhouse.llm.jaccard.families import find_candidate_groups, compute_signatures
from orderhouse.llm.jaccard.shingles import Similarity
from orderhouse.llm.jaccard.tiles import compare, assign_chunks
from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import join_salted, equi_join_condition
from orderhouse.storage.workspace import stage

CHUNK_SHINGLES = 1 << 18


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Matching is exact, barring 64-bit shingle hash collisions. Rows with no words or a null id match
    nothing. Rows that share an id are connected through it.

    `count_links` adds `n_links`, the number of other rows that each row matches. This compares all
    tiles of a family, whereas components alone can skip most tiles of a large near-duplicate group.
    """
    profiles = stage(compute_signatures(keyed_texts(docs), similarity), "profiles")
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    distinct_sets = stage(
        profiles.filter(is_eligible)
        .groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies"))
        .select("set_key", "n_shingles", "copies", "first.*"),
        "sets",
    )
    candidate_groups = find_candidate_groups(profiles.filter(is_eligible))
    members = distinct_sets.join(
        candidate_groups, F.xxhash64("set_key") == F.col("node")
    ).drop("set_key", "node")
    chunked = assign_chunks(
        members.withColumn("settled", F.lit(False)), similarity, chunk_shingles
    )
    if count_links:
        edges = stage(compare(chunked, docs, similarity, F.lit(True)), "links")
    else:
        edges = _find_spanning_edges(chunked, docs, similarity, chunk_shingles)

    link_counts = edges.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(edges).join(
        link_counts, equi_join_condition(node="a"), "right"
    )
    grouped_sets = stage(
        distinct_sets.join(components, equi_join_condition(doc_id="a"), "left")
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter("n_links > 0")
        .select(
            "set_key",
            F.coalesce("component", "doc_id").alias("component_id"),
            "n_links",
        ),
        "grouped_sets",
    )
    doc_keys = profiles.select(
        "doc_id", "n_shingles", F.when(is_eligible, F.col("set_key")).alias("key")
    )
    return join_salted(doc_keys, grouped_sets, "key", "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows whose id is null or the minimum of their component, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_doc_ids(docs, stage(duplicate_ids, "near_copies"))


def _find_spanning_edges(
    chunked: DataFrame, docs: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Return enough edges to produce the same components as the full similarity graph.

    The first pass compares only equal or adjacent chunk numbers, which connects most of a large
    group. Sets in each family's largest component are marked `settled`. Comparing settled sets
    cannot change the components, so the second pass runs only the tiles with unsettled sets.
    """
    is_adjacent = F.abs(F.col("own.chunk") - F.col("other.chunk")) <= 1
    edges = stage(compare(chunked, docs, similarity, is_adjacent), "links")
    large_groups = stage(
        chunked.filter("own.chunk > 1").select("family").distinct(), "large_families"
    )
    if large_groups.isEmpty():
        return edges
    members = chunked.join(large_groups, "family", "left_semi").drop(
        "own", "nearby", "settled"
    )
    labelled = members.join(
        connected_components(edges), equi_join_condition(doc_id="node"), "left"
    )
    labelled = stage(labelled, "labelled")
    sizes = (
        labelled.filter("component IS NOT NULL").groupBy("family", "component").count()
    )
    largest = sizes.groupBy("family").agg(
        F.max(F.struct("count", "component"))["component"]
    )
    joined = join_salted(
        labelled, largest.toDF("led", "leading"), "family", "led", "left"
    )
    in_largest = F.coalesce(F.col("component") == F.col("leading"), F.lit(False)).alias(
        "settled"
    )
    chunked = assign_chunks(
        joined.select(*members.columns, in_largest), similarity, chunk_shingles
    )
    needs_comparison = ~(F.col("own.settled") & F.col("other.settled"))
    return edges.union(
        stage(compare(chunked, docs, similarity, needs_comparison), "links")
    )
