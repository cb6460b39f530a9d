"""Tests for generating tables, text, chunks, files and refresh sets."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderhouse.audits.business_rules import audit_line_rules, audit_order_rollups
from orderhouse.audits.columns import audit_columns
from orderhouse.audits.foreign_keys import audit_foreign_keys
from orderhouse.audits.primary_keys import audit_primary_keys
from orderhouse.generation import jobs
from orderhouse.generation.columns import with_category, with_text
from orderhouse.generation.files import write_files
from orderhouse.generation.invariance import (
    CHUNK_COUNTS,
    SCALING_TABLES,
    check_invariance,
)
from orderhouse.generation.refresh_sets import deleted_keys, generate_insert_rows
from orderhouse.generation.scale import Scale, chunk_span, generate_units
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary, VocabularyError
from orderhouse.schema import CUSTOMER, LINEITEM, ORDERS, PART, REGION, SUPPLIER
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse
from tests.generation_model import ReferenceGenerator, draw
from tests.support import sort_rows, physical_plan, read_text_lines, collect_tuples

COMMENT_LENGTHS = {
    "supplier": (25, 100),
    "customer": (29, 116),
    "part": (5, 22),
    "partsupp": (49, 198),
    "orders": (19, 78),
    "lineitem": (10, 43),
}
parametrize_growing_tables = pytest.mark.parametrize(
    "table", SCALING_TABLES, ids=lambda table: table.name
)


@pytest.fixture(scope="module")
def generator(spark, small_dir):
    return WarehouseGenerator.mirroring(spark, small_dir)


@pytest.fixture(scope="module")
def factor_one(spark):
    return WarehouseGenerator(spark, Scale.of_factor(1))


def get_structured_columns(table):
    return [name for name in table.columns if not name.endswith(("comment", "address"))]


@parametrize_growing_tables
def test_table_matches_reference_generator(spark, small_dir, generator, table):
    df = getattr(jobs, f"generate_{table.name}")(spark, small_dir)
    rows = df.collect()
    reference = getattr(
        ReferenceGenerator(generator.scale.suppliers, generator.vocabulary), table.name
    )
    expected = [
        row
        for unit in range(1, generator.unit_count(table) + 1)
        for row in reference(unit)
    ]
    assert sorted(
        tuple(row[c] for c in get_structured_columns(table)) for row in rows
    ) == sorted(expected)

    min_length, max_length = COMMENT_LENGTHS[table.name]
    assert all(
        min_length <= len(row[table.comment_column]) <= max_length for row in rows
    )
    for address_column in (name for name in table.columns if name.endswith("address")):
        assert all(
            re.fullmatch("[A-Za-z0-9, ]{10,40}", row[address_column]) for row in rows
        )
    assert df.drop("slot").dtypes == [
        (field.name, field.type) for field in table.fields
    ]
    assert "Exchange hashpartitioning" not in physical_plan(df)


@parametrize_growing_tables
def test_last_chunk_at_ten_terabytes_matches_reference(spark, table):
    large_gen = WarehouseGenerator(spark, Scale.of_factor(10_000))
    chunk_count = large_gen.unit_count(table) // 20
    reference = getattr(
        ReferenceGenerator(large_gen.scale.suppliers, large_gen.vocabulary), table.name
    )
    units = chunk_span(large_gen.unit_count(table), chunk_count, chunk_count)
    actual_df = large_gen.chunk(table, chunk_count, chunk_count).select(
        get_structured_columns(table)
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        row for unit in units for row in reference(unit)
    )


@pytest.mark.parametrize("factor", [30_000, 100_000])
@pytest.mark.parametrize("table", [ORDERS, LINEITEM], ids=lambda table: table.name)
def test_rows_match_reference_at_largest_scale_factors(spark, table, factor):
    large_gen = WarehouseGenerator(spark, Scale.of_factor(factor))
    reference = getattr(
        ReferenceGenerator(large_gen.scale.suppliers, large_gen.vocabulary), table.name
    )
    order_count = large_gen.scale.orders
    columns = get_structured_columns(table)
    actual_df = large_gen.rows(
        table, large_gen.units(table, 10**9, [1, 10**9])
    ).select(columns)
    units = [
        unit
        for chunk_no in (1, 10**9)
        for unit in chunk_span(order_count, 10**9, chunk_no)
    ]
    assert sorted(collect_tuples(actual_df)) == sorted(
        row for unit in units for row in reference(unit)
    )
    assert (
        generate_insert_rows(large_gen, table, [1]).select(columns).first()[1:]
        == reference(order_count + 1)[0][1:]
    )


def test_unequal_spans_are_packed_contiguously(spark):
    order_count = Scale.of_factor(1000).orders
    spans = [
        (n, chunk_span(order_count, n, i + 1)) for n in CHUNK_COUNTS for i in range(n)
    ]
    plan = physical_plan(generate_units(spark, spans, "chunk_count"))
    assert (
        12 * order_count
        <= int(re.search(r"Range \(0, (\d+)", plan)[1])
        <= 12.6 * order_count
    )
    spans = [(1, range(5, 3_000_005)), (2, range(0)), (3, range(1, 4))]
    totals_df = (
        generate_units(spark, spans, "tag")
        .groupBy("tag")
        .agg(F.count("*"), F.sum("unit_no"))
    )
    assert sorted(collect_tuples(totals_df)) == [
        (1, 3_000_000, sum(range(5, 3_000_005))),
        (3, 3, 6),
    ]


def test_refresh_inserts_are_generated_without_shuffle(spark, small_dir):
    assert "hashpartitioning" not in physical_plan(
        jobs.generate_refresh_inserts(spark, small_dir)
    )


def test_refresh_sets_after_1000_delete_previously_inserted_orders(spark):
    gen = WarehouseGenerator(spark, Scale(100))
    orders_df = gen.table(ORDERS).union(
        generate_insert_rows(gen, ORDERS, [1]).select(ORDERS.columns)
    )
    keys_df = deleted_keys(gen, [1000, 1001]).select(
        F.col("orderkey").alias("o_orderkey")
    )
    assert keys_df.join(orders_df, "o_orderkey").count() == 30


def test_wide_keys_exceed_32_bits_and_pass_rollup_audit(spark):
    large_gen = WarehouseGenerator(spark, Scale.of_factor(100_000), wide_keys=True)
    assert (
        large_gen.recipe.name != WarehouseGenerator(spark, large_gen.scale).recipe.name
    )
    last_chunk = Warehouse(spark, lambda table: large_gen.chunk(table, 10**9, 10**9))
    assert (
        2**33
        < last_chunk.lineitem.agg(F.max("l_partkey")).first()[0]
        <= large_gen.scale.parts
    )
    assert (
        last_chunk.orders.agg(F.max("o_orderkey")).first()[0]
        == 4 * large_gen.scale.orders
    )
    assert audit_order_rollups(last_chunk).isEmpty()


def test_scale_factor_one_matches_published_rows(factor_one):
    def get_first_row(table):
        return factor_one.chunk(table, 10_000, 1).orderBy(*table.key).first()

    assert get_first_row(ORDERS)[:5] == (
        1,
        36901,
        "O",
        Decimal("173665.47"),
        date(1996, 1, 2),
    )
    assert get_first_row(LINEITEM)[:6] == (1, 155190, 7706, 1, 17, Decimal("21168.23"))
    assert get_first_row(PART).p_name == "goldenrod lavender spring chocolate lace"
    assert (
        factor_one.chunk(SUPPLIER, 10_000, 8449).first().s_address
        == "Wp34zim9qYFbVctdW"
    )
    assert (
        factor_one.chunk(CUSTOMER, 150_000, 143347).first().c_address == "1aReFYv,Kw4"
    )
    inserted = (
        generate_insert_rows(factor_one, ORDERS, [75]).orderBy("o_orderkey").first()
    )
    assert (inserted.o_orderkey, inserted.o_custkey) == (444009, 95779)


def test_scale_factor_one_deletes_fill_94_of_100_segments(factor_one):
    keys = collect_tuples(deleted_keys(factor_one, [1], segments=100))
    assert [key for _, segment, key in keys if segment == 1] == [
        *range(1, 8),
        *range(32, 40),
        64,
    ]
    assert max(segment for _, segment, _ in keys) == 94


def test_refresh_set_is_independent_of_other_sets_in_batch(generator):
    batch_df = generate_insert_rows(generator, LINEITEM, [1, 2, 1000])
    assert sort_rows(batch_df.filter("set_no = 2")) == sort_rows(
        generate_insert_rows(generator, LINEITEM, [2])
    )
    assert batch_df.join(generator.table(LINEITEM), "l_orderkey").isEmpty()
    with pytest.raises(ValueError, match="set numbers"):
        deleted_keys(generator, [0])


def test_generated_warehouse_passes_all_audits(spark):
    generated_wh = WarehouseGenerator(spark, Scale.of_factor("0.01")).warehouse()
    wh = Warehouse(spark, lambda table: stage(generated_wh[table], table.name))
    key_stats = {row.table_name: row for row in audit_primary_keys(wh).collect()}
    assert key_stats["lineitem"].row_count == 60_175
    assert all(row.row_count == row.distinct_keys for row in key_stats.values())
    assert audit_foreign_keys(wh).filter("orphan_rows + null_rows > 0").isEmpty()
    assert audit_columns(wh).filter("null_violations + size_violations > 0").isEmpty()
    assert audit_line_rules(wh).filter("failed + undecided > 0").isEmpty()
    assert audit_order_rollups(wh).isEmpty()


def test_only_sampled_suppliers_have_customer_reviews(factor_one):
    for key, comment in (
        factor_one.table(SUPPLIER).select("s_suppkey", "s_comment").collect()
    ):
        review = "Complaints" if draw(753643799, key, 0, 100) < 50 else "Recommends"
        is_reviewed = draw(202794285, key, 1, 10000) <= 10
        assert (
            re.findall("Customer .*(Complaints|Recommends)", comment)
            == [review] * is_reviewed
        )
        assert 25 <= len(comment) <= 100


def test_geography_matches_vocabulary(spark, small_dir, generator):
    nations, regions = (
        generator.vocabulary.entries(name) for name in ("nations", "regions")
    )
    region_keys = list(accumulate(step for _, step in nations))
    rows = sorted(collect_tuples(jobs.generate_geography(spark, small_dir)))
    assert [row[:4] for row in rows] == [
        (key, nations[key].token, region, regions[region].token)
        for key, region in enumerate(region_keys)
    ]
    assert all(28 <= len(comment) <= 115 for row in rows for comment in row[4:])


def test_concatenated_chunks_equal_full_table(generator):
    rows = [
        row
        for chunk_no in (1, 2, 3)
        for row in collect_tuples(generator.chunk(LINEITEM, 3, chunk_no))
    ]
    assert rows == collect_tuples(generator.table(LINEITEM))


@pytest.mark.parametrize("chunk_no", [0, 4])
def test_rejects_out_of_range_chunk_number(generator, tmp_path, chunk_no):
    with pytest.raises(ValueError, match="chunk"):
        generator.chunk(ORDERS, 3, chunk_no)
    with pytest.raises(ValueError, match="chunk"):
        write_files(
            generator, str(tmp_path), [REGION], chunk_count=3, chunk_no=chunk_no
        )


def test_output_is_independent_of_chunk_count(spark, tiny_dir):
    runs = jobs.check_chunk_invariance(spark, tiny_dir).collect()
    assert len(runs) == 6 * 12 and all(run.same_rows for run in runs)
    assert len({run.fingerprint for run in runs}) == 6
    assert {
        (run.row_count, run.last_key) for run in runs if run.table_name == "orders"
    } == {(600, 2400)}


def test_invariance_check_saves_mismatched_rows(spark, tmp_path):
    class PartitionDependentGenerator(WarehouseGenerator):
        def rows(self, table, units):
            is_first_partition = (F.spark_partition_id() == 0).cast("bigint")
            return (
                super().rows(table, units).withColumn("s_nationkey", is_first_partition)
            )

    runs_df = check_invariance(
        PartitionDependentGenerator(spark, Scale(4)), str(tmp_path), [SUPPLIER], [1, 2]
    )
    assert collect_tuples(runs_df.select("chunk_count", "same_rows")) == [
        (1, True),
        (2, False),
    ]
    diff_df = spark.read.parquet(str(tmp_path / "supplier")).select(
        "s_suppkey", "surplus"
    )
    assert sorted(collect_tuples(diff_df)) == [(3, -1), (3, 1), (4, -1), (4, 1)]


@pytest.mark.parametrize(
    ("lists", "message"),
    [
        ({"segments": {"A": 1, "B": 1}}, "'segments' needs 5"),
        ({"nouns": {"unused": 0}}, "'nouns' has no token"),
        ({"sentences": {"NP Z": 1}}, "symbol 'Z'"),
    ],
)
def test_invalid_vocabulary_raises_descriptive_error(spark, lists, message):
    invalid_gen = WarehouseGenerator(
        spark, Scale(1), Vocabulary.standard().taking(Vocabulary.of(**lists))
    )
    with pytest.raises(VocabularyError, match=message):
        invalid_gen.table(CUSTOMER)


def test_weighted_categories_follow_fitted_weights(spark):
    vocabulary = Vocabulary.standard().taking(
        Vocabulary.of(segments={"A": 90_000, "B": 0, "C": 10_000})
    )
    customers_df = WarehouseGenerator(
        spark, Scale(200), vocabulary, weighted=True
    ).table(CUSTOMER)
    counts = dict(customers_df.groupBy("c_mktsegment").count().collect())
    assert counts == pytest.approx({"A": 2700, "C": 300}, abs=60)


def test_category_is_null_without_positive_weight(spark):
    assert collect_tuples(with_category(spark.range(1), "kind", "id", [("a", 0)])) == [
        (0, None)
    ]


def test_texts_vary_in_length_and_follow_word_weights(spark, small_dir, generator):
    texts = [row.new_text for row in jobs.generate_text(spark, small_dir).collect()]
    length_counts = Counter(map(len, texts))
    assert all(
        0.008 <= length_counts[length] / len(texts) <= 0.027 for length in range(19, 79)
    )
    assert set(length_counts) == set(range(19, 79))
    assert max(Counter(texts).values()) <= len(texts) / 100

    word_counts = Counter(
        word for text in texts for word in re.split("[^a-z]+", text)[1:-1]
    )
    noun_weights = dict(generator.vocabulary.entries("nouns"))
    for noun, weight in noun_weights.items():
        frequency = word_counts[noun] / sum(
            word_counts[other] for other in noun_weights
        )
        assert frequency == pytest.approx(weight / sum(noun_weights.values()), abs=0.02)


def test_text_is_substring_of_valid_sentences_and_deterministic_per_key(spark):
    rules = {
        "sentences": "NP VP P NP T",
        "noun_phrases": "J N",
        "verb_phrases": "X V D",
    }
    rules |= {"nouns": "öl", "verbs": "go", "adjectives": "😀", "adverbs": "far"}
    rules |= {"prepositions": "to", "auxiliaries": "may", "terminators": "!"}
    vocabulary = Vocabulary.of(**{name: {token: 1} for name, token in rules.items()})
    texts = dict(
        with_text(spark.range(300), "text", ["id"], 30, 70, vocabulary).collect()
    )
    assert all(text in " 😀 öl may go far to the 😀 öl!" * 5 for text in texts.values())
    assert (min(map(len, texts.values())), max(map(len, texts.values()))) == (30, 70)
    assert collect_tuples(
        with_text(spark.range(7, 8), "text", ["id"], 30, 70, vocabulary)
    ) == [(7, texts[7])]


def test_write_files_resumes_and_overwrites_only_when_forced(generator, tmp_path):
    chunked_dir = str(tmp_path / "chunked")
    unchunked_dir = str(tmp_path / "whole")
    write_files(generator, chunked_dir, [CUSTOMER], chunk_count=3, chunk_no=2)
    completed_files = set((tmp_path / "chunked/customer.tbl.2").iterdir())
    write_files(generator, chunked_dir, [CUSTOMER], chunk_count=3)
    assert set((tmp_path / "chunked/customer.tbl.2").iterdir()) == completed_files
    write_files(generator, unchunked_dir, [CUSTOMER])
    assert read_text_lines(chunked_dir) == read_text_lines(unchunked_dir)
    assert all(
        line.count("|") == 8 and line.endswith("|")
        for line in read_text_lines(chunked_dir)
    )

    with pytest.raises(FileExistsError, match="other settings"):
        write_files(generator, chunked_dir, [CUSTOMER], chunk_count=2)
    write_files(
        generator,
        chunked_dir,
        [CUSTOMER],
        chunk_count=2,
        file_format="insert",
        force=True,
    )
    statements = read_text_lines(chunked_dir)
    assert len(statements) == generator.scale.customers
    assert all(
        line.startswith("INSERT INTO CUSTOMER (C_CUSTKEY, ") for line in statements
    )


def test_large_table_keeps_completed_chunks_after_failure(spark, tmp_path, monkeypatch):
    class FailingChunkGenerator(WarehouseGenerator):
        def rows(self, table, units):
            return super().rows(
                table, units.filter(F.assert_true(F.col("chunk_no") != 2).isNull())
            )

    monkeypatch.setattr("orderhouse.generation.files.UNITS_PER_SLOT_AND_JOB", 0)
    with pytest.raises(PySparkException):
        write_files(
            FailingChunkGenerator(spark, Scale(9)),
            str(tmp_path),
            [SUPPLIER],
            chunk_count=3,
        )
    assert len(read_text_lines(tmp_path)) == 3
    write_files(
        WarehouseGenerator(spark, Scale(9)), str(tmp_path), [SUPPLIER], chunk_count=3
    )
    assert [int(line.split("|")[0]) for line in read_text_lines(tmp_path)] == list(
        range(1, 10)
    )
