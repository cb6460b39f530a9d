"""Build small datasets with far more bad data than the samples. All corruption is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from orderhouse.inputs import (
    LANDING_LINES,
    NAMED_LISTS,
    REFRESH_FEED,
    RESULT_LINES,
    input_path,
)
from orderhouse.schema import (
    BIGINT,
    DATE,
    DECIMAL,
    INT,
    LINEITEM,
    PARTSUPP,
    TABLES,
    TEXT,
    Table,
)
from orderhouse.warehouse import table_path
from tests.support import create_arrow_table, read_parquet_rows

EDGE_CASE_VALUES = {
    BIGINT: [None, 0, -1, 1, 2**62, -(2**62)],
    INT: [None, 0, -1, 2**31 - 1],
    DECIMAL: [None, "0.00", "-0.05", "1.00", "0.50", "-12345.67", "999999.99"],
    DATE: [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1995, 6, 17),
        date(2003, 2, 28),
    ],
    TEXT: [
        None,
        "",
        " ",
        "NULL",
        "a|b",
        "it's",
        "x\ny",
        "x\r",
        "\\",
        "é😀",
        "specialrequests" * 30,
    ],
}
EDGE_CASE_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1.005",
        "-0.005",
        "1e3",
        "0x1",
        "١",
        "1\n",
    ),
    *("2147483648", "9223372036854775807", "9223372036854775808", "9999999999999.995"),
    *(
        "1995-02-29",
        "1996-02-29",
        "1995-1-01",
        "0000-01-01",
        "0001-01-01",
        "1995-01-01T",
    ),
    *(
        "NULL",
        "'NULL'",
        "null",
        "''",
        "'",
        "'a''b'",
        "'a'b'",
        "'x', 'y'",
        "');'",
        "'1996-02-29'",
    ),
]
EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        "NULL",
        "0",
        "-0.0",
        "0.004",
        "0.005",
        "-0.005",
        "007",
        "7.000",
        "  7",
        "7\t",
        "7.",
    ),
    *(
        "100",
        "101",
        "101.01",
        "200",
        "200.005",
        "-100",
        "-101",
        "1e2",
        "é",
        "9" * 18 + ".995",
    ),
]


def write_corrupted_dataset(source: str, target: Path, seed: int = 1) -> str:
    """Write a corrupted copy of the `source` dataset, preserving only its table guarantees."""
    random = Random(seed)
    for table in TABLES:
        source_rows = read_parquet_rows(table_path(source, table))
        rows = list(
            {
                tuple(row[name] for name in table.key): row for row in source_rows
            }.values()
        )
        if table.grows:
            rows = [
                _inject_edge_case_values(row, table, table.key, random) for row in rows
            ]
        if table == LINEITEM:
            rows += random.choices(rows, k=200) + [rows[7]] * (len(rows) // 2)
        if table == PARTSUPP:
            rows += [
                _inject_edge_case_values(row, table, table.key, random)
                for row in rows[:120]
            ]
        random.shuffle(rows)
        pq.write_table(
            create_arrow_table(table, rows),
            table_path(str(target), table),
            row_group_size=500,
        )
    corruptors = {
        NAMED_LISTS: _corrupt_lists,
        REFRESH_FEED: _add_conflicting_changes,
        LANDING_LINES: _corrupt_landing_lines,
        RESULT_LINES: _corrupt_result_lines,
    }
    for table, corrupt in corruptors.items():
        rows = corrupt(read_parquet_rows(input_path(source, table)), random)
        random.shuffle(rows)
        pq.write_table(create_arrow_table(table, rows), input_path(str(target), table))
    return str(target)


def write_empty_dataset(source: str, target: Path) -> str:
    """Write a dataset that is empty except for the named lists copied from `source`."""
    for table in TABLES:
        pq.write_table(create_arrow_table(table, []), table_path(str(target), table))
    for table in (NAMED_LISTS, REFRESH_FEED, LANDING_LINES, RESULT_LINES):
        rows = (
            read_parquet_rows(input_path(source, table)) if table == NAMED_LISTS else []
        )
        pq.write_table(create_arrow_table(table, rows), input_path(str(target), table))
    return str(target)


def _inject_edge_case_values(
    row: dict, table: Table, protected_columns: tuple[str, ...], random: Random
) -> dict:
    sampled_fields = (
        f
        for f in table.fields
        if f.name not in protected_columns and random.random() < 0.05
    )
    return row | {
        field.name: random.choice(EDGE_CASE_VALUES[field.type])
        for field in sampled_fields
    }


def _corrupt_lists(rows: list[dict], random: Random) -> list[dict]:
    overrides = {("classes_3", 2): {"token": "guess"}, ("nouns", 2): {"weight": 0}}
    overrides |= {("nouns", 3): {"weight": -4}, ("nouns", 4): {"weight": 5000}}
    return [row | overrides.get((row["list_name"], row["pos"]), {}) for row in rows]


def _add_conflicting_changes(rows: list[dict], random: Random) -> list[dict]:
    """Add many conflicting change records for a few keys, with non-contiguous set numbers."""
    hot_keys = random.sample(sorted({row["orderkey"] for row in rows}), 12) + [1, 2, 3]
    protected_columns = tuple(REFRESH_FEED.columns[:7])
    for row in random.choices(rows, k=500):
        overrides = {
            "orderkey": random.choice(hot_keys),
            "set_no": random.choice([-1, 0, 1, 2, 3, 4, 5, 6, 40]),
            "arrived_at": row["arrived_at"]
            + timedelta(microseconds=random.randrange(10**10)),
            "kind": random.choices(
                [row["kind"], "order", "line", "Delete"], [6, 1, 1, 1]
            )[0],
        }
        rows.append(
            _inject_edge_case_values(
                row | overrides, REFRESH_FEED, protected_columns, random
            )
        )
    rows.append(rows[0] | {"set_no": 20, "kind": "remark"})
    ids = random.sample(range(-1000, 10**6), len(rows))
    return [row | {"record_id": record_id} for row, record_id in zip(rows, ids)]


def _replace_random_field(
    line: str, separator: str, replacements: list[str], random: Random
) -> str:
    fields = line.split(separator)
    fields[random.randrange(len(fields))] = random.choice(replacements)
    return separator.join(fields)


def _corrupt_landing_lines(rows: list[dict], random: Random) -> list[dict]:
    suffixes = ["", "", "", "0", ".old", "/é"]
    for line_no, row in enumerate(random.choices(rows, k=3000), start=10_000):
        prefix, marker, values = row["line"].rpartition("VALUES (")
        if marker:
            line = (
                prefix
                + marker
                + _replace_random_field(values[:-2], ", ", EDGE_CASE_FIELDS, random)
                + ");"
            )
        else:
            line = _replace_random_field(values, "|", EDGE_CASE_FIELDS, random)
        if random.random() < 0.2:
            line = random.choice(["{}\r", "{}\r\r", "{}|", "\t{}", "--{}"]).format(line)
        file_name = row["file_name"] + random.choice(suffixes)
        rows.append({"file_name": file_name, "line_no": line_no, "line": line})
    return rows


def _corrupt_result_lines(rows: list[dict], random: Random) -> list[dict]:
    """Add a run of edge-case results with a fifth system and sparse line numbers."""
    for query_no in (1, 3, 8, 13, 18, 23):
        for line_no in range(1, 60 * 9001, 9001):
            num_columns = random.choice([2, 2, 4, 6, 10])
            line = "|".join(random.choices(EDGE_CASE_CELLS, k=num_columns))
            for system in ("alder", "birch", "cedar", "_Z/é +"):
                system_line = random.choices(
                    [
                        line,
                        _replace_random_field(line, "|", EDGE_CASE_CELLS, random),
                        f"{line}||",
                        "|||",
                        " ",
                    ],
                    [5, 12, 1, 1, 1],
                )[0]
                result_key = {"run_id": -5, "system_name": system, "query_no": query_no}
                rows.append(result_key | {"line_no": line_no, "line": system_line})
    return rows
