"""Tests for text formats, loads and exports. All malformed lines are synthetic test data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderhouse.inputs import LANDING_LINES
from orderhouse.operators.frames import create_literal_df
from orderhouse.operators.joins import equi_join_condition
from orderhouse.plans.pricing import forecast_revenue
from orderhouse.schema import LINEITEM, NATION, ORDERS, REGION, SUPPLIER, TABLES
from orderhouse.sources import (
    answer_sets,
    columns,
    delimited,
    insert_script,
    jdbc,
    loading,
)
from orderhouse.sources.clustered import cluster
from orderhouse.sources.database import Database
from orderhouse.sources.lines import read_lines
from orderhouse.storage.snapshots import LAYOUTS_DATABASE
from orderhouse.warehouse import Warehouse
from tests.support import (
    create_df,
    sort_rows,
    physical_plan,
    settings,
    write_text_files,
    read_text_lines,
    collect_tuples,
    warehouse,
)

EDGE_CASE_TEXTS = [
    " edges ",
    "it's",
    "'', '",
    'a "b"',
    "back\\",
    "NULL",
    "",
    "é😀",
    "');",
]
EDGE_CASE_TEXTS += ["'" * 50_000]


@pytest.fixture
def database(spark):
    return Database.in_workspace(spark, "test")


def regions(spark, comments):
    rows = (
        {"r_regionkey": k, "r_name": "R", "r_comment": c}
        for k, c in enumerate(comments)
    )
    return create_df(spark, REGION, rows)


def collect_reject_reasons(spark, parse, table, lines):
    landing_df = create_literal_df(
        spark, [("f", 1, line) for line in lines], LANDING_LINES.ddl
    )
    return dict(parse(landing_df, table).select("line", "reason").collect())


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path):
    long_file = [f"line {number}\r" if number % 7 else "" for number in range(1, 2001)]
    files = {"t.tbl.1": long_file, "t.tbl é+1": ["a"], "other": ["b"]}
    files |= {"t.tbl.3/part-00001.txt": ["z"], "t.tbl.3/part-00000.txt": ["x", "y"]}
    folder = write_text_files(tmp_path / "in 100%", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = read_lines(spark, folder, "t.tbl")
    expected = {"t.tbl.1": long_file, "t.tbl é+1": ["a"], "t.tbl.3": ["x", "y", "z"]}
    assert sorted(collect_tuples(lines_df)) == sorted(
        (name, i, line)
        for name, lines in expected.items()
        for i, line in enumerate(lines, start=1)
    )


def test_read_lines_uses_single_file_scan(spark, tmp_path):
    files = {"t.tbl.1": ["a", "", "a"], "t.tbl.2": [], "t.tbl.3": [""]}
    lines_df = read_lines(spark, write_text_files(tmp_path, files))
    assert lines_df.sparkSession is spark
    assert physical_plan(lines_df).count("FileScan text") == 1
    assert sorted(collect_tuples(lines_df)) == [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(("slots_before", "slots_after"), [(2, 13), (13, 2)])
def test_line_numbers_are_independent_of_parallelism(
    spark, tmp_path, slots_before, slots_after
):
    files = {
        f"t.tbl.{size}": [str(i) for i in range(1, size + 1)]
        for size in (3, 40, 41, 900)
    }
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with settings(
        spark, {"spark.sql.files.openCostInBytes": 10, parallelism_key: slots_before}
    ):
        lines_df = read_lines(spark, write_text_files(tmp_path, files))
        with settings(spark, {parallelism_key: slots_after}):
            actual = sorted(collect_tuples(lines_df))
    assert actual == [
        (name, int(line), line) for name, lines in files.items() for line in lines
    ]


def test_delimited_parser_reports_first_error_per_line(spark):
    expected = {
        "1|N|2|text|": None,
        "1|N|2|text": None,
        "-01||2||ignored": None,
        "1|N|2": "malformed line",
        "1|N|2|a|b|": "malformed line",
        "": "malformed line",
        " 1|N|x|text|": "bad n_nationkey",
        "1|N|9223372036854775808|text|": "bad n_regionkey",
    }
    assert collect_reject_reasons(spark, delimited.parse, NATION, expected) == expected


def test_insert_parser_validates_statements_and_skips_comments(spark):
    prefix = "INSERT INTO REGION (R_REGIONKEY, R_NAME, R_COMMENT) VALUES ("
    expected = {
        f"{prefix}1, 'a, b', NULL);\r": None,
        f"{prefix}NULL, 'a', 'b');": "bad r_regionkey",
        f"{prefix}'1', 'a', 'b');": "bad r_regionkey",
        f"{prefix}1, a, 'b');": "bad r_name",
        f"{prefix}1, 'it's', 'b');": "malformed line",
        f"{prefix}1, 'a', 'b'); DROP TABLE REGION;": "malformed line",
    }
    lines = [*expected, "", "\r", "-- remark"]
    assert collect_reject_reasons(spark, insert_script.parse, REGION, lines) == expected


@pytest.mark.parametrize(
    ("text_format", "writable", "unwritable"),
    [
        (delimited, EDGE_CASE_TEXTS, ["a|b", "a\nb", "a\r"]),
        (insert_script, [*EDGE_CASE_TEXTS, "a|b", None], ["a\nb", "a\r"]),
    ],
    ids=["delimited", "insert"],
)
def test_export_round_trips(spark, tmp_path, text_format, writable, unwritable):
    text_format.export(regions(spark, ["stale"] * 30), REGION, str(tmp_path))
    export = text_format.export(
        regions(spark, writable + unwritable), REGION, str(tmp_path)
    )
    parsed = loading.read_folder(
        spark, str(tmp_path), REGION, f"{tmp_path}/read", text_format.parse
    )
    assert [
        row.r_comment for row in parsed.rows.orderBy("line_no").collect()
    ] == writable
    assert parsed.rejects.isEmpty()
    quarantined_rows = spark.read.parquet(export.quarantine).collect()
    assert sorted(row.r_comment for row in quarantined_rows) == sorted(unwritable)


def test_export_formats_numbers_for_bulk_loaders(spark, tmp_path):
    rows = [
        {"l_quantity": q, "l_discount": "-0.05"}
        for q in ("100.00", "0.00", "2.50", "-3.00")
    ]
    lineitem_df = create_df(spark, LINEITEM, rows)
    export = delimited.export(lineitem_df, LINEITEM, str(tmp_path), final_pipe=False)
    assert read_text_lines(export.files) == [
        f"||||{q}||-0.05" + "|" * 9 for q in (100, 0, "2.50", -3)
    ]


def test_load_replaces_all_tables_and_keeps_first_row_per_key(
    spark, tmp_path, database
):
    initial_folder = write_text_files(tmp_path / "a", {"nation.tbl": ["1|N|1|old|"]})
    loading.load(loading.source_from_folder(spark, initial_folder), database)
    files = {
        "region.tbl.2": ["1|second|c|"],
        "region.tbl.10": ["x", "01|first|c|", "1|third|c|"],
    }
    loaded = loading.load_folder(
        spark, write_text_files(tmp_path / "b", files), database.name
    )

    assert database.table_names() == sorted(table.name for table in TABLES)
    assert collect_tuples(spark.table(f"{database.name}.region")) == [(1, "first", "c")]
    assert loaded.warehouse.nation.isEmpty()
    assert sorted(collect_tuples(loaded.rejects(REGION))) == [
        ("region.tbl.10", 1, "x", "malformed line"),
        ("region.tbl.10", 3, "1|third|c|", "repeated key"),
        ("region.tbl.2", 1, "1|second|c|", "repeated key"),
    ]


def test_load_rescans_only_tables_with_duplicate_keys(
    spark, tmp_path, database, monkeypatch
):
    calls, original_fn = [], loading._repeats
    monkeypatch.setattr(
        loading, "_repeats", lambda *args: calls.append(args) or original_fn(*args)
    )
    files = {
        "region.tbl": ["1|R|c|"] * 2,
        "nation.tbl": ["1|N|1|c|", "|N|1|c|", "|N|1|c|", ""],
    }
    loaded = loading.load_folder(
        spark, write_text_files(tmp_path, files), database.name
    )

    assert [table for *_, table in calls] == [REGION]
    report_df = loaded.report().filter("lines_read > 0")
    assert sorted(
        collect_tuples(
            report_df.select("table_name", "rejected", "repeated", "row_count")
        )
    ) == [
        ("nation", 3, 0, 1),
        ("region", 0, 1, 1),
    ]


def test_failed_load_preserves_existing_tables(spark, tmp_path, database):
    source = loading.source_from_folder(
        spark, write_text_files(tmp_path, {"region.tbl": ["1|old|c|"]})
    )
    loading.load(source, database)
    write_text_files(tmp_path, {"region.tbl": ["2|new|c|"]})

    def failing_source(table):
        if table == LINEITEM:
            raise ConnectionError("the delivery broke off")
        return source(table)

    with pytest.raises(ConnectionError):
        loading.load(failing_source, database)
    assert collect_tuples(database.warehouse().region) == [(1, "old", "c")]


def test_load_raises_on_missing_folder(spark, tmp_path, database):
    with pytest.raises(FileNotFoundError):
        loading.load_folder(spark, str(tmp_path / "mistyped"), database.name)


def test_clear_refuses_to_drop_managed_table(spark, database):
    spark.range(3).write.saveAsTable(f"{database.name}.lineitem")
    with pytest.raises(ValueError, match="would delete data"):
        database.clear()
    assert spark.table(f"{database.name}.lineitem").count() == 3


@pytest.fixture
def hand_edited(spark, tmp_path):
    suppliers = [
        "short",
        " +3 |c|a| 1|p|1.005|note|more|\r",
        "1|a|a|1|p|-2|x",
        "2|b|a|1|p|1e3|x",
    ]
    files = {"region.tbl": ["0|R|c"], "supplier.tbl": [*suppliers, "3|again|a|1|p|1|x"]}
    return loading.source_from_folder(spark, write_text_files(tmp_path, files))


def test_lenient_reload_keeps_first_rows_up_to_limit(hand_edited, database):
    loaded = loading.reload_leniently(hand_edited, database, limit=1)
    assert collect_tuples(loaded.warehouse.supplier) == [
        (3, "c", "a", 1, "p", Decimal("1.01"), "note")
    ]
    assert (4, "bad s_acctbal") in collect_tuples(
        loaded.rejects(SUPPLIER).select("line_no", "reason")
    )
    counts = dict(loaded.report().select("table_name", "row_count").collect())
    assert counts == {table.name: int(table in (REGION, SUPPLIER)) for table in TABLES}


def test_strict_reload_raises_on_invalid_number(hand_edited, database):
    loading.reload_leniently(hand_edited, database)
    with pytest.raises(
        loading.BadLineError, match="supplier.tbl, line 4: bad s_acctbal"
    ):
        loading.reload_leniently(hand_edited, database, strict=True)
    assert database.warehouse().region.count() == 1
    assert database.warehouse().supplier.isEmpty()


def test_answer_set_preserves_row_order_across_part_files(spark, tmp_path):
    result_df = spark.range(500).select(
        "id",
        (F.col("id") / 8).alias("eighth"),
        F.when(F.col("id") > 0, "a|b\n").alias("text"),
    )
    answer_sets.write_answer_set(result_df.limit(3), str(tmp_path), "q7.out")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        descending_df = result_df.orderBy(F.desc("id"))
        answer_sets.write_answer_set(descending_df, str(tmp_path), "q7.out", places=2)
    assert len(list((tmp_path / "q7.out").glob("part-*"))) > 1
    lines = read_text_lines(tmp_path)
    assert (lines[0], lines[1], lines[-1]) == (
        "id|eighth|text",
        "499|62.38|a b ",
        "0|0.00|NULL",
    )
    cells_df = answer_sets.read_answer_cells(spark, str(tmp_path)).filter("col_no = 1")
    positions = sorted(collect_tuples(cells_df.select("query_no", "row_no", "number")))
    assert positions == [(7, row_no, 500 - row_no) for row_no in range(1, 501)]


@pytest.mark.parametrize("table", [ORDERS, LINEITEM], ids=lambda table: table.name)
def test_split_and_join_columns_round_trip(spark, hostile_dir, tmp_path, table):
    df = Warehouse.from_folder(spark, hostile_dir)[table]
    path = columns.split_columns(df, table, str(tmp_path))
    assert sort_rows(columns.join_columns(spark, path, table)) == sort_rows(df)


def test_clustering_keeps_rows_prunes_partitions_and_avoids_shuffle(
    spark, hostile_dir, database
):
    original = Warehouse.from_folder(spark, hostile_dir)
    cluster(warehouse(spark, orders=[{"o_orderkey": -7}]), database, (ORDERS,))
    wh = cluster(original, database)
    for table in TABLES:
        assert sort_rows(wh[table]) == sort_rows(original[table])

    location = spark.catalog.getDatabase(database.name).locationUri
    spark.sql(f"DROP DATABASE {LAYOUTS_DATABASE} CASCADE")
    for reopened in (
        database.warehouse(),
        Warehouse.open(spark.newSession(), location),
    ):
        assert sort_rows(reopened.lineitem) == sort_rows(original.lineitem)
        assert "PartitionFilters: [isnotnull(l_shipyear" in physical_plan(
            forecast_revenue(reopened)
        )
        with settings(reopened.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            plan = physical_plan(
                reopened.lineitem.join(
                    reopened.orders, equi_join_condition(l_orderkey="o_orderkey")
                )
            )
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_jdbc_copy_is_lossless_and_idempotent_despite_task_retry(spark):
    class DuplicatingTarget(jdbc.JdbcTarget):
        """Duplicates the first non-empty region write to simulate a task retry after commit."""

        repeats = [REGION]

        def replace(self, table, df):
            if table in self.repeats and not df.isEmpty():
                self.repeats.remove(table)
                df = df.union(df)
            super().replace(table, df)

    order = {
        "o_orderkey": 2**62,
        "o_totalprice": "-9999999999999.99",
        "o_orderdate": "1995-06-17",
    }
    orders = [order | {"o_comment": text} for text in [None, *EDGE_CASE_TEXTS]]
    wh = warehouse(spark, region=[{"r_regionkey": 1}], orders=orders)
    target = DuplicatingTarget.embedded(spark)
    first, second = (collect_tuples(jdbc.copy_warehouse(wh, target)) for _ in range(2))
    assert first == second and not target.repeats
    assert {
        ("region", 1, 1, 1),
        ("orders", len(orders), len(orders) * 2**62, 1),
    } < set(first)
    assert sort_rows(target.query(spark, "SELECT * FROM orders")) == sort_rows(
        wh.orders
    )


def test_jdbc_target_reads_url_and_credentials_from_session(spark):
    # The URL and password are dummy test values.
    conf = {
        jdbc.URL_SETTING: "jdbc:example:db",
        jdbc.CREDENTIAL_SETTINGS["password"]: "made-up",
    }
    with settings(spark, conf):
        target = jdbc.JdbcTarget.from_session(spark)
    assert (target.url, target.options) == ("jdbc:example:db", {"password": "made-up"})
    assert "made-up" not in repr(target)
