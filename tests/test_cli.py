"""End-to-end tests that chain CLI commands into typical user workflows."""

from __future__ import annotations

import re

import pytest

from orderhouse.cli import main
from tests.support import read_text_lines


def run(command: str) -> int:
    return main(command.split())


def test_generate_load_refresh_query_and_compare(spark, tmp_path, capsys):
    root = tmp_path
    assert run(f"generate --scale 0.01 {root}/dump --format insert --chunks 2") == 0
    assert (
        run(f"load {root}/dump {root}/db --format insert --database walkthrough") == 0
    )
    assert "|60175 " in capsys.readouterr().out
    assert run(f"query {root}/db {root}/before --standard-places --queries 1 11") == 0

    assert run(f"generate-refresh --scale 0.01 {root}/sets --sets 1 2") == 0
    assert run(f"refresh {root}/db {root}/sets {root}/refreshed --files") == 0
    assert run(f"audit {root}/refreshed --checks primary-keys order-totals") == 0
    assert (
        run(
            f"query {root}/refreshed {root}/after --queries 1 11 --set 11.nation=GERMANY"
        )
        == 0
    )
    assert read_text_lines(root / "after/q11.out") == read_text_lines(
        root / "before/q11.out"
    )
    assert run(f"compare {root}/log old={root}/before same={root}/before") == 0
    assert run(f"compare {root}/log old={root}/before new={root}/after") == 1

    statement = (
        "SELECT r_name, r_regionkey * 1.5 FROM region ORDER BY r_regionkey DESC LIMIT 2"
    )
    assert main(["sql", "walkthrough", statement, "--output", f"{root}/own"]) == 0
    assert read_text_lines(root / "own")[1:] == ["MIDDLE EAST|6.0", "EUROPE|4.5"]


def test_audit_of_dirty_tables_fails_and_saves_findings(spark, tiny_dir, tmp_path):
    assert run(f"audit {tiny_dir} --checks foreign-keys --output {tmp_path}") == 1
    assert spark.read.parquet(f"{tmp_path}/foreign-keys").count() == 10


def test_invalid_input_prints_error_message(spark, tmp_path, capsys):
    assert run(f"report {tmp_path}") == 2
    assert "no table 'region'" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run(f"query {tmp_path} {tmp_path} --set 6.discount=six")
    assert "6.discount=six" in capsys.readouterr().err


def test_enforce_cluster_export_and_reload(spark, tiny_dir, tmp_path, capsys):
    root = tmp_path
    assert run(f"enforce {tiny_dir} {root}/clean") == 0
    assert run(f"cluster {root}/clean {root}/fast --database laid_out --buckets 2") == 0
    assert run(f"query {root}/clean {root}/a --seed 7 --queries 3 12") == 0
    assert run(f"query {root}/fast {root}/b --seed 7 --queries 3 12") == 0
    assert read_text_lines(root / "a") == read_text_lines(root / "b")

    assert run(f"export laid_out {root}/text --tables region nation") == 0
    capsys.readouterr()
    assert run(f"reload {root}/text {root}/few --database first_rows --limit 20") == 0
    assert re.search(r"\|nation +\|20 ", capsys.readouterr().out)
