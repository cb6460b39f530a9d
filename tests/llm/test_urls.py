"""Tests for URL rules, canonicalization and the blocklist Bloom filter. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderhouse.llm.urls import Rule, canonical_url, judge_urls
from orderhouse.llm.urls.blocked_bloom import BlockedBloomFilter
from orderhouse.operators.frames import create_literal_df
from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import sort_rows, physical_plan, settings, collect_tuples

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
LONG_PATH = "/" * 200_000 + "x"


def create_urls_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        F.format_string("http://a.test/%d", "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        (
            "http://A.Example.NET/en/?q",
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
            False,
        ),
        (
            "http://example.net/en/bad",
            "example.net",
            "/en/bad",
            "example.net/en/",
            "allow",
            True,
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", False),
        ("x://net/EN/", "net", "/EN/", "net/", "block", False),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow", False),
        ("http://É.net:80/a\nb", "É.net:80", "/a\nb", None, "allow", False),
        *[("https://www.a.test/bad/#top", "www.a.test", "/bad/", None, "block", True)]
        * 2,
        (f"http://a.test{LONG_PATH}", "a.test", LONG_PATH, None, "allow", False),
        *((url, "", "", None, "allow", False) for url in (None, "", "a.test/bad")),
    ]
    rows = [(row[0], 1, 2) for row in expected]
    pages_df = create_literal_df(spark, rows, "url string, Host int, row int")
    blocklist = [
        "http://example.net/en/bad",
        *["http://a.test/bad"] * 2,
        None,
        "a.test/bad",
    ]
    result_df = judge_urls(
        pages_df, create_literal_df(spark, zip(blocklist), "url string"), RULES
    )
    assert result_df.columns == [
        "url",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    assert sort_rows(result_df.drop("row")) == sort_rows(expected)


def test_canonical_url_normalizes_url_variants(spark):
    expected = [
        (
            "HTTPS://me@WWW.A.test.:443/P//?b=2&utm_source=x&&a=1&ref#f",
            "a.test/P?a=1&b=2",
        ),
        ("http://a.test:8080?gclid=1", "a.test:8080"),
        ("http://wwwa.test/?reference=1", "wwwa.test?reference=1"),
        ("a.test", None),
    ]
    urls_df = create_literal_df(spark, expected, "url string, canonical string")
    assert (
        collect_tuples(urls_df.select("url", canonical_url(F.col("url")))) == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    may_be_listed = BlockedBloomFilter(
        create_urls_df(spark, 0, 5000), 1 << 20
    ).may_contain(F.col("url"))
    assert create_urls_df(spark, 0, 5000).filter(may_be_listed).count() == 5000
    assert create_urls_df(spark, 5000, 55_000).filter(may_be_listed).count() < 250


@pytest.mark.parametrize(
    ("listed", "filter_bytes"), [(0, 64), (300, 64), (300, 1 << 20)]
)
def test_hash_join_removes_false_positives(spark, listed, filter_bytes):
    pages_df = create_urls_df(spark, 0, 3000).union(
        spark.range(6000).select(F.lit("http://a.test/7"))
    )
    with settings(spark, NO_BROADCAST_CONF):
        result_df = judge_urls(
            pages_df, create_urls_df(spark, 0, listed), filter_bytes=filter_bytes
        )
        verdicts = [row.verdict for row in result_df.collect()]
    assert len(verdicts) == 9000 and verdicts.count("block") == (
        listed and listed + 6000
    )
    assert "ShuffledHashJoin" in physical_plan(
        result_df
    ) and "Python" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(
        create_urls_df(spark, 0, 0), create_urls_df(spark, 0, 5), RULES
    ).isEmpty()
