"""Tests for query and report suites, provisioning, qualification and concurrent sessions."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest

from orderhouse.audits.tolerance import standard_classes
from orderhouse.inputs import REFRESH_FEED, read_input
from orderhouse.operators.differences import fingerprint
from orderhouse.plans.catalogue import QUERIES, validate_parameters
from orderhouse.refresh.merge import apply_sets
from orderhouse.warehouse import MissingTableError, Warehouse
from orderhouse.workflows import concurrent_sessions, jobs
from orderhouse.workflows.published_figures import PUBLISHED_ANSWERS
from orderhouse.workflows.qualification import judge_answers
from orderhouse.workflows.query_suite import run_queries
from orderhouse.workflows.random_parameters import ParameterChoices, sample_parameters
from orderhouse.workflows.report_suite import run_reports
from tests.support import write_text_files, read_text_lines, collect_tuples, warehouse


@pytest.fixture
def wh(spark, tiny_dir):
    return Warehouse.from_folder(spark, tiny_dir)


def test_interrupted_suite_resumes_without_rewriting_completed_answers(
    wh, tmp_path, monkeypatch
):
    def interrupt_query(wh):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(QUERIES, 6, interrupt_query)
        run_queries(wh, str(tmp_path), [4, 6])
    completed_files = set((tmp_path / "q4.out").iterdir())
    assert not (tmp_path / "q6.out").exists()

    assert (6, 1, 1) in collect_tuples(run_queries(wh, str(tmp_path), [4, 6]))
    assert set((tmp_path / "q4.out").iterdir()) == completed_files
    assert read_text_lines(tmp_path / "q6.out") == [
        "revenue",
        str(QUERIES[6](wh).first().revenue),
    ]


def test_changed_parameters_overwrite_answers_and_invalid_parameters_write_nothing(
    wh, tmp_path
):
    with pytest.raises(TypeError, match="start must be"):
        run_queries(wh, str(tmp_path), [4, 6], {6: {"start": "2020-01-01"}})
    assert not list(tmp_path.iterdir())
    run_queries(wh, str(tmp_path), [4, 6])
    future_date_parameters = dict.fromkeys([4, 6], {"start": date(2020, 1, 1)})
    sizes_df = run_queries(wh, str(tmp_path), [4, 6], future_date_parameters)
    assert sorted(collect_tuples(sizes_df)) == [(4, 0, 2), (6, 1, 1)]
    assert read_text_lines(tmp_path) == [
        "o_orderpriority|order_count",
        "revenue",
        "NULL",
    ]


def test_run_reports_raises_with_missing_table_name(spark, tmp_path):
    for location in (str(tmp_path), "default"):
        with pytest.raises(MissingTableError, match="no table 'region'"):
            run_reports(spark, location)


def test_scale_factor_one_matches_published_answers(spark, tiny_dir):
    results = jobs.qualify_against_published_answers(spark, tiny_dir).collect()
    assert {row.query_no: row.verdict for row in results} == {
        n: "passed" if n in PUBLISHED_ANSWERS else "not compared" for n in QUERIES
    }
    assert all((row.verdict == "not compared") == bool(row.reason) for row in results)


def test_qualification_fails_on_incorrect_or_missing_last_row(spark, tmp_path):
    answers = {f"q{n}.out": ["header", *PUBLISHED_ANSWERS[n]] for n in (9, 18, 21)}
    answers["q9.out"][-1] = answers["q9.out"][-1].rsplit("|", 1)[0] + "|1.00"
    answers["q18.out"].pop()
    sizes_df = spark.createDataFrame(
        [(9, 175), (18, 57), (21, 100)], "query_no int, row_count bigint"
    )
    results_df = judge_answers(
        sizes_df, write_text_files(tmp_path, answers), standard_classes(spark)
    )
    assert [row.verdict for row in sorted(results_df.collect())] == [
        "failed",
        "failed",
        "passed",
    ]


def test_answers_are_recomputed_when_source_tables_change(
    spark, wh, small_dir, tmp_path
):
    other_wh = Warehouse.from_folder(spark, small_dir)
    run_queries(wh, str(tmp_path), [6])
    run_queries(other_wh, str(tmp_path), [6])
    assert read_text_lines(tmp_path / "q6.out")[1] == str(
        QUERIES[6](other_wh).first().revenue
    )


def test_colour_sampling_uses_full_range_and_excludes_invalid_values(spark):
    colours = [
        first + second for first in "abcdefghijklmnop" for second in "abcdefghijkl"
    ]
    wh = warehouse(
        spark, part=[{"p_name": f"{word} blue"} for word in ["", "Forest", *colours]]
    )
    sampled = {
        colour
        for seed in range(6)
        for colour in ParameterChoices.drawn_from(wh, seed).colours
    }
    assert sampled <= set(colours) and sampled & set(colours[100:])


def test_published_answer_files_are_fully_compared_except_comment_columns(
    spark, wh, tmp_path
):
    output_dir = tmp_path / "computed"
    sizes_df = run_queries(wh, str(output_dir), [3, 4, 6, 10])
    answers = {
        name: read_text_lines(output_dir / name)
        for name in ("q3.out", "q4.out", "q10.out")
    }
    answers["q10.out"][1] += " and a longer comment"
    answers["q3.out"].pop()
    answers["q4.out"][-1] += "0"
    published_dir = write_text_files(tmp_path / "published", answers)
    results_df = judge_answers(
        sizes_df, str(output_dir), standard_classes(spark), published_dir
    )
    assert dict(results_df.select("query_no", "verdict").collect()) == {
        3: "failed",
        4: "failed",
        6: "not compared",
        10: "passed",
    }


def test_sampled_parameters_are_valid_for_all_queries():
    for seed in range(20):
        sampled = sample_parameters(Random(seed), ParameterChoices())
        assert sampled.keys() == QUERIES.keys()
        assert sampled[7]["nation"] != sampled[7]["partner"]
        for query_no, parameters in sampled.items():
            validate_parameters(query_no, parameters)


def test_concurrent_answers_match_serial_answers_on_same_snapshot(
    spark, wh, tiny_dir, tmp_path
):
    feed_df = read_input(spark, tiny_dir, REFRESH_FEED)
    log = concurrent_sessions.run_sessions(
        wh, feed_df, str(tmp_path / "live"), sessions=2, query_nos=[1, 4, 13]
    ).collect()
    assert [(entry.session_no, entry.last_set) for entry in log] == [
        (session_no, last_set) for session_no in (1, 2) for last_set in (None, 3, 6)
    ]
    wh_by_set = {None: wh}
    for n in (3, 6):
        wh_by_set[n] = wh.with_snapshot(
            apply_sets(wh, feed_df, f"{tmp_path}/{n}", last_set=n)
        )
    for entry in log:
        seed = f"0 {entry.session_no}"
        sampled = sample_parameters(Random(seed), ParameterChoices.drawn_from(wh, seed))
        answer_df = QUERIES[entry.query_no](
            wh_by_set[entry.last_set], **sampled[entry.query_no]
        )
        assert (
            answer_df.agg(fingerprint(answer_df.columns)).first()[0]
            == entry.fingerprint
        )


def test_refresh_failure_propagates_without_blocking_sessions(
    spark, wh, tiny_dir, monkeypatch
):
    def fail_refresh(*args, **kwargs):
        raise ConnectionError("the storage is gone")

    monkeypatch.setattr(concurrent_sessions, "apply_sets", fail_refresh)
    feed_df = read_input(spark, tiny_dir, REFRESH_FEED)
    with pytest.raises(ConnectionError):
        concurrent_sessions.run_sessions(wh, feed_df, "unused", query_nos=[1, 6])
