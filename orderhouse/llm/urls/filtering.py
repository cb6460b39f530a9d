"""Allow or block pages by URL."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.urls.blocked_bloom import BlockedBloomFilter
from orderhouse.operators.frames import with_computed_once
from orderhouse.operators.joins import join_salted
from orderhouse.operators.sizing import fits_broadcast
from orderhouse.storage.workspace import stage

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches tracking and empty query parameters.
TRACKING_PARAMETER_PATTERN = r"^(?:(?:utm_[^=]*|gclid|fbclid|msclkid|ref)(?:=|\z)|\z)"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "listed")


class Rule(NamedTuple):
    """An allow or block rule for a lowercase `host`, including subdomains, and a `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it does not contain "://".

    Strips the scheme, user info, "www.", default ports, trailing slashes, tracking parameters and
    fragment. Lowercases the host and sorts the query parameters.
    """
    host = F.regexp_replace(
        _extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    params = F.split(_extract_url_part(url, 3), "&")
    canonical_params = F.sort_array(
        F.filter(params, lambda param: ~param.rlike(TRACKING_PARAMETER_PATTERN))
    )
    base_url = F.concat(host, F.rtrim(_extract_url_part(url, 2), F.lit("/")))
    query = F.nullif(F.array_join(canonical_params, "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", base_url, query))


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict` and `listed` columns of `pages`.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is
    blocked when its canonical `url` matches a canonical `url` in `blocklist`. Null or schemeless
    URLs have an empty host and path and are never listed. All rows are kept, including duplicates.

    The blocklist can be arbitrarily large. Pages ruled out by its Bloom filter of at most
    `filter_bytes` skip the shuffle; the rest are hash-joined to it, with skewed URLs salted.
    """
    urls = (
        blocklist.select(canonical_url(F.col("url")).alias("listed_url"))
        .dropna()
        .distinct()
    )
    urls = stage(urls, "listed_urls")
    may_be_listed = BlockedBloomFilter(urls, filter_bytes).may_contain(
        F.col("canonical")
    )

    keyed_pages = pages.select("url", F.struct("*").alias("row"))
    keyed_pages = with_computed_once(
        keyed_pages, "canonical", canonical_url(F.col("url"))
    )
    build_side = urls if fits_broadcast(urls) else urls.hint("shuffle_hash")
    joined = join_salted(
        keyed_pages.filter(may_be_listed), build_side, "canonical", "listed_url", "left"
    )
    is_listed = F.col("listed_url").isNotNull()
    verdict = F.coalesce(
        "ruling.verdict", F.when(is_listed, "block").otherwise("allow")
    )
    return (
        keyed_pages.filter(~may_be_listed)
        .unionByName(joined, allowMissingColumns=True)
        .withColumns(
            {
                "host": _extract_host(F.col("url")),
                "path": _extract_url_part(F.col("url"), 2),
            }
        )
        .withColumn("ruling", _match_rule(rules))
        .withColumn("row", F.col("row").dropFields(*RESULT_COLUMNS))
        .select(
            "row.*",
            "host",
            "path",
            "ruling.rule",
            verdict.alias("verdict"),
            is_listed.alias("listed"),
        )
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the top-priority rule matching `host` and `path`, or null."""

    def build_rule_expr(rule: Rule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"rule {rule.name} must allow or block, not {rule.verdict!r}"
            )
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(rule.fits(F.col("host"), F.col("path")), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(build_rule_expr, sorted_rules), no_match)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)
