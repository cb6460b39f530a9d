"""Tests for comparing answer sets using tolerance classes."""

from __future__ import annotations

import json

from orderhouse.audits.comparison import compare_folders, log_folder_name
from orderhouse.audits.tolerance import (
    CLASSES_DDL,
    classes_from_lists,
    standard_classes,
)
from orderhouse.inputs import NAMED_LISTS, read_input
from orderhouse.operators.frames import create_literal_df
from tests.support import sort_rows, write_text_files, read_text_lines, collect_tuples

# (tolerance class, expected value, actual value, verdict), at and just past each tolerance.
CASES = [
    ("str", "a \r", "a", None),
    ("str", " a", "a", "mismatch"),
    ("str", "1.0", "1.00", "mismatch"),
    ("cnt", "  010", "10.000", None),
    ("cnt", "-0", "0.0", None),
    ("cnt", "10", "1", "mismatch"),
    ("int", "1", "1." + "0" * 40 + "1", "mismatch"),
    ("num", "1.005", "1.01", None),
    ("num", "-0.004", "0", None),
    ("num", "1.004" + "9" * 40, "1.01", "mismatch"),
    ("sum", "1", "101.004", "tolerated"),
    ("sum", "1", "101.005", "mismatch"),
    ("sum", "NULL", "0", "mismatch"),
    ("rat", "0.5", "-0.5", "tolerated"),
    ("rat", "0.5", "1.51", "mismatch"),
    ("avg", "-200", "-202", "tolerated"),
    ("avg", "198", "200", "mismatch"),
    ("avg", "0", "0.01", "mismatch"),
    ("num", "9" * 18 + ".995", "1" + "0" * 18 + ".00", "mismatch"),
    ("guess", "same", "same", "unknown_class"),
]


def test_tolerance_class_boundaries(spark, tmp_path):
    folders = {
        name: write_text_files(
            tmp_path / name, {"q1.out": ["h", "|".join(c[side] for c in CASES)]}
        )
        for side, name in enumerate("ab", start=1)
    }
    classes = [(1, col_no, case[0]) for col_no, case in enumerate(CASES, start=1)]
    comparison = compare_folders(
        spark,
        folders,
        create_literal_df(spark, classes, CLASSES_DDL),
        str(tmp_path / "log"),
    )
    findings = {row.col_no: row for row in comparison.findings.collect()}
    expected = {
        col_no: case[3] for col_no, case in enumerate(CASES, start=1) if case[3]
    }
    assert {col_no: row.verdict for col_no, row in findings.items()} == expected
    assert (findings[16].difference, findings[16].percent) == (2.0, 1.0)
    assert (findings[18].difference, findings[18].percent) == (0.01, None)


def test_rows_are_matched_by_position_and_rerun_overwrites_only_its_own_log(
    spark, tmp_path
):
    answers = {
        "a": {
            "q4.out": ["", "header", "x|1", "", "y|2", "z|3"],
            "q6.out": ["header", "5"],
        },
        "b": {
            "q4.out": ["other header", "x |1||", "y|2|extra"],
            "q6.out": ["header", "5.00"],
        },
        "c": {
            "q4.out": ["header", "x|1", "y|2", "z|4"],
            "notes.txt": ["not an answer set"],
        },
    }
    folders = {
        name: write_text_files(tmp_path / name, files)
        for name, files in answers.items()
    }
    log_dir = tmp_path / "log"
    classes_df = standard_classes(spark)
    assert sorted(
        collect_tuples(
            compare_folders(spark, folders, classes_df, str(log_dir)).tally()
        )
    ) == [
        ("a", "b", 4, 1, 1, 0, 0, 2),
        ("a", "b", 6, 0, 0, 0, 0, 0),
        ("a", "c", 4, 0, 0, 1, 0, 1),
        ("a", "c", 6, 1, 0, 0, 0, 1),
        ("b", "c", 4, 1, 1, 0, 0, 2),
        ("b", "c", 6, 1, 0, 0, 0, 1),
    ]

    compare_folders(
        spark, {"a": folders["a"], "b": folders["a"]}, classes_df, str(log_dir)
    )
    assert read_text_lines(log_dir / log_folder_name(("a", "b"))) == []
    (entry,) = map(
        json.loads,
        read_text_lines(log_dir / log_folder_name(("a", "c")) / "query_no=4"),
    )
    assert (entry["row_no"], entry["expected"], entry["actual"]) == (3, "3", "4")


def test_standard_classes_match_sample_lists(spark, tiny_dir):
    sample_classes_df = classes_from_lists(read_input(spark, tiny_dir, NAMED_LISTS))
    assert sort_rows(standard_classes(spark)) == sort_rows(sample_classes_df)
