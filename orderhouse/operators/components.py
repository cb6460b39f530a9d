"""Connected components of a graph with integer node IDs.

Each iteration merges every node into its lowest neighbour, until no edges remain. Ordering by node
ID contracts stars and cliques immediately but converges slowly on chains, so an iteration that
fails to halve the edge count is followed by one in hash order (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). This keeps the iteration count logarithmic.
Only partial aggregates and salted joins are used, so the algorithm tolerates heavy skew, such as a
node with a third of all edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import HotKeys, join_salted
from orderhouse.storage.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with the minimum node ID of its `component`.

    Self-loops are ignored. Each iteration is staged in shared storage, which truncates the lineage
    and survives executor loss.
    """
    edges, edge_count = _stage_edges(edges)
    merges, seeds = [], [None]
    while edge_count:
        merges.append(stage(_choose_merge_targets(edges, seeds[-1]), "merges"))
        hot_keys = HotKeys(edges, "a", "b")
        merged = _apply_labels(
            _apply_labels(edges, "a", merges[-1], hot_keys), "b", merges[-1], hot_keys
        )
        previous_count, (edges, edge_count) = edge_count, _stage_edges(merged)
        seeds.append(len(seeds) if 2 * edge_count > previous_count else None)
    labels = merges.pop() if merges else edges.toDF("node", "component")
    while merges:
        labels = _apply_labels(merges.pop(), "component", labels)
    return _relabel_by_min_node(labels) if any(seeds) else labels


def _stage_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, then return the staged edges and their count."""
    normalized = (
        edges.filter("a != b")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )
    staged = stage(normalized.distinct(), "edges")
    return staged, staged.count()


def _choose_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.col(node_col) if seed is None else F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", sort_key("candidate")).alias("component"))
    )


def _apply_labels(
    df: DataFrame, column: str, labels: DataFrame, source: HotKeys | None = None
) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_salted(
        df, labels.toDF("labelled", "label"), column, "labelled", "left", source
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    labels = stage(labels, "labels")
    return _apply_labels(
        labels, "component", labels.groupBy("component").agg(F.min("node"))
    )
