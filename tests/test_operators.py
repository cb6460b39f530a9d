"""Test DataFrame operators against plain Python results and under data skew."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from orderhouse.operators.components import connected_components
from orderhouse.operators.differences import diff_rows, fingerprint
from orderhouse.operators.frames import create_literal_df
from orderhouse.operators.groups import first_per_key, top_n_per_key
from orderhouse.operators.joins import (
    HotKeys,
    join_preaggregated,
    join_salted,
    join_summary,
    mark_present,
    equi_join_condition,
    regroup,
)
from orderhouse.operators.membership import join_with_prefilter, build_membership_filter
from orderhouse.operators.positions import renumber, with_row_numbers
from orderhouse.storage.workspace import stage
from tests.support import (
    LARGE_TABLE_CONF,
    sort_rows,
    physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 60,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(60_000).select(
            key.alias("key"), F.xxhash64("id").alias("value")
        )


def test_join_to_aggregate_splits_skewed_partition(skewed):
    joined_df = join_summary(skewed, skewed.groupBy("key").count(), ["key"])
    stats_df = joined_df.agg(F.count("*"), F.max("count"), F.max("value"))
    assert stats_df.collect()[0][:2] == (60_000, 20_000)
    assert "skew=true" in physical_plan(stats_df)


def test_regroup_preserves_skew_join_optimization(spark, skewed):
    joined_df = skewed.join(
        spark.range(60_000).select((F.col("id") * 1).alias("key")), "key"
    )
    grouped_df = regroup(joined_df, ["key"], F.count("*").alias("rows"), F.max("value"))
    assert max(row.rows for row in grouped_df.collect()) == 20_000
    assert "skew=true" in physical_plan(grouped_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, how, hot_key
):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    left_df = spark.range(0, 60_000, numPartitions=8).select(key.alias("key"))
    right_df = spark.range(50_000).toDF("other_key")
    assert HotKeys(left_df, "key")["key"] == [hot_key]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_salted(left_df, right_df, "key", "other_key", how)
        partition_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 20_000
    assert diff_rows(
        left_df.join(right_df, equi_join_condition(key="other_key"), how), joined_df
    ).isEmpty()


def test_measures_are_preaggregated_before_shuffle_join(spark, skewed):
    right_df = spark.range(1).toDF("other_key")
    joined_df = join_preaggregated(
        skewed, right_df, equi_join_condition(key="other_key"), ["key"], copies=F.lit(1)
    )
    assert collect_tuples(joined_df) == [(0, 20_000, 0)]


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_key(skewed, ["key"], [F.asc("value")], 3, "rank")
    assert top_df.filter("key = 0").count() == 3
    assert "3, Partial" in physical_plan(top_df)


def test_first_per_key_preserves_entire_row_including_nulls(spark):
    rows = [(1, 2, "late"), (1, 1, None), (None, 5, "only")]
    df = create_literal_df(spark, rows, "key int, turn int, value string")
    assert sort_rows(first_per_key(df, ["key"], ["turn"])) == sort_rows(rows[1:])


def test_mark_present_ignores_duplicate_and_null_lookup_keys(spark):
    df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_literal_df(spark, [(1,), (1,), (None,)], "key int")
    marked_df = mark_present(df, lookup_df, ["key"], "present")
    assert sort_rows(marked_df) == [(1, True), (1, True), (2, False), (None, False)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_numbers(
            spark.range(1000).orderBy(F.desc("id")), "position"
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_tuples(numbered_df) == [
        (1000 - position, position) for position in range(1, 1001)
    ]


def test_renumbering_closes_gaps_across_blocks(spark):
    rng = Random(1)
    sequences = {
        key: sorted(rng.sample(range(-50, 500), 20 * key)) for key in range(1, 5)
    }
    expected = [
        (k, n, pos)
        for k, seq in sequences.items()
        for pos, n in enumerate(seq, start=1)
    ]
    df = create_literal_df(
        spark, [row[:2] for row in reversed(expected)], "key int, n bigint"
    )
    assert (
        sorted(collect_tuples(renumber(df, ["key"], "n", "position", block_bits=3)))
        == expected
    )


def test_connected_components_labels_chain_star_and_ring_graphs(spark):
    nodes = Random(2).sample(range(-(10**12), 10**12), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += 2 * list(zip(ring, ring[1:] + ring[:1]))
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert dict(components) == {
        min(members): sorted(members) for members in (chain, star, ring)
    }


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    def compute_fingerprint(*rows):
        return (
            create_literal_df(spark, rows, "a int, b int")
            .agg(fingerprint(["a", "b"]))
            .first()[0]
        )

    assert compute_fingerprint((1, 2), (3, 4)) == compute_fingerprint((3, 4), (1, 2))
    assert compute_fingerprint((1, 2), (1, 2), (3, 4)) != compute_fingerprint(
        (1, 2), (3, 4), (3, 4)
    )
    assert compute_fingerprint((1, None)) != compute_fingerprint((None, 1))


def test_diff_rows_counts_missing_and_extra_rows(spark):
    expected_df = create_literal_df(spark, [(1,), (2,), (None,)], "a int")
    actual_df = create_literal_df(spark, [(2,), (2,), (2,), (None,)], "a int")
    assert sort_rows(diff_rows(expected_df, actual_df)) == [(1, -1), (2, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefilter_is_selective_and_preserves_join_result(spark, how):
    df = spark.range(20_000).select(F.nullif("id", F.lit(500)).alias("key"))
    lookup_df = df.filter("key IS NULL OR key % 100 = 0").withColumn(
        "partner", F.lit(1)
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_with_prefilter(df, lookup_df, ["key"], how)
    assert sort_rows(joined_df) == sort_rows(join_summary(df, lookup_df, ["key"], how))
    assert 200 <= df.filter(build_membership_filter(lookup_df, ["key"])).count() < 600


@pytest.mark.parametrize("wanted", [[], [None], [2], [None, 2, 2]])
def test_range_prefilter_handles_null_and_duplicate_keys(spark, wanted):
    keys = [(None,), (None,), (1,), (2,), (2,), (3,)]
    df = stage(create_literal_df(spark, keys, "key bigint"), "rows")
    lookup_df = create_literal_df(spark, [(key,) for key in wanted], "key bigint")
    with settings(spark, LARGE_TABLE_CONF):
        for how, keep_matches in (("left_semi", True), ("left_anti", False)):
            expected = [row for row in keys if (row[0] in wanted) == keep_matches]
            assert sort_rows(
                join_with_prefilter(df, lookup_df, ["key"], how)
            ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_prefilter_join_distributes_hot_keys_across_partitions(spark, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(0, 15_000, numPartitions=8).selectExpr(
        skewed_key_expr, "1 AS line"
    )
    lookup_df = create_literal_df(
        spark, [(7, 1, 1), (None, 1, 2), (10, 1, 3)], "key int, line int, more int"
    )
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = join_with_prefilter(
            df, lookup_df, ["key", "line"], how, salted=True
        )
        actual = collect_tuples(joined_df.select("*", F.spark_partition_id()))
    expected = sort_rows(join_summary(df, lookup_df, ["key", "line"], how))
    assert sort_rows(row[:-1] for row in actual) == expected
    for key in (7, None):
        assert (
            how == "left_anti" or len({row[-1] for row in actual if row[0] == key}) >= 4
        )
