"""An incremental index of a corpus's live texts, for exact deduplication across batches.

Texts are duplicates if they are identical after removing ASCII whitespace; nulls count as empty.
Only digests are shuffled to the shard filters. A miss proves a text is new, so it is not shuffled.
Texts that hit are bucketed by content and compared in full, which also eliminates false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.documents import WHITESPACE
from orderhouse.llm.exact.cuckoo import CuckooFilter, flag_probable_duplicates
from orderhouse.operators.frames import create_literal_df, union_all
from orderhouse.operators.groups import first_per_key
from orderhouse.operators.joins import join_salted
from orderhouse.operators.membership import join_with_prefilter, build_membership_filter
from orderhouse.operators.sizing import get_shuffle_partitions
from orderhouse.storage.snapshots import Layout, SnapshotFolder, StoredTable
from orderhouse.storage.workspace import stage, unique_name

DIGESTS_PER_SHARD = 2_000_000
FILTERS_DDL = "shard bigint, slots binary"
KEYS_DDL = "digest bigint, text_sha256 string, keep_id bigint"
CONTENT_KEY = ("digest", "content")


def find_copies(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within `docs`. See `DigestIndex.judge` for the output."""
    return _create_empty_index(docs).judge(docs)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping all columns of the row `find_copies` selects from each group."""
    _, candidate_ids = _create_empty_index(docs)._screen(docs)
    rows = _normalised(docs, F.struct("*").alias("row"))
    is_candidate = build_membership_filter(candidate_ids, ["doc_id"])
    candidates = rows.filter(is_candidate).select(
        "content",
        "row",
        _dedup_sort_key().alias("order"),
        F.xxhash64(F.to_json("row")).alias("tie"),
    )
    deduplicated = first_per_key(candidates, ["content"], ["order", "tie"])
    return (
        rows.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def _create_empty_index(docs: DataFrame) -> DigestIndex:
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), docs.count() // DIGESTS_PER_SHARD
    )
    return DigestIndex.empty(docs.sparkSession, num_shards)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable version of the index. Inserts and deletes return a new version.

    `filters` has one row per shard in use, and `keys` one per live text. Content is stored in
    write-once, bucketed segments that are shared by all later snapshots.
    """

    shards: int
    filters: DataFrame
    keys: DataFrame
    saved_content: Mapping[str, StoredTable] = field(default_factory=dict)
    new_content: tuple[DataFrame, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> DigestIndex:
        """Create an empty index. Use one shard per `DIGESTS_PER_SHARD` expected texts."""
        filters, keys = (
            create_literal_df(spark, [], ddl).limit(0)
            for ddl in (FILTERS_DDL, KEYS_DDL)
        )
        return cls(shards, filters, keys)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load the latest snapshot of the index from `folder`."""
        latest = SnapshotFolder(spark, folder).latest()
        if latest is None:
            raise FileNotFoundError(f"there is no index in {folder}")
        content = {
            name: latest.tables[name]
            for name in latest.tables.keys() - {"filters", "keys"}
        }
        return cls(latest.notes["shards"], latest["filters"], latest["keys"], content)

    def save(self, folder: str) -> DigestIndex:
        """Commit a snapshot to `folder`. If interrupted, the previous snapshot stays current."""
        snapshots = SnapshotFolder(self.keys.sparkSession, folder)
        segments = {unique_name("content"): content for content in self.new_content}
        layouts = dict.fromkeys(segments, Layout(self.shards, CONTENT_KEY, CONTENT_KEY))
        written = snapshots.write(
            {"filters": self.filters, "keys": self.keys, **segments}, layouts
        )
        snapshots.publish(
            {**self.saved_content, **written}, snapshots.latest(), shards=self.shards
        )
        return self.open(self.keys.sparkSession, folder)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

        An indexed text keeps its canonical document, which counts toward the group size. Otherwise
        the row with the most code points is kept, with ties broken by lowest ID, nulls last.
        Repeated rows are all counted but reported once, so each group has at most one kept row.
        """
        digests, candidate_ids = self._screen(docs)
        groups = stage(
            _normalised(docs)
            .filter(build_membership_filter(candidate_ids, ["doc_id"]))
            .groupBy(*CONTENT_KEY, "text_sha256")
            .agg(F.min(_dedup_sort_key()).alias("best"), F.count("*").alias("rows"))
            .transform(self._with_holders)
            .select(F.col("text_sha256").alias("group"), "best", "rows", "holder"),
            "copy_groups",
        )
        is_new = F.col("holder").isNull()
        min_sort_key = F.coalesce("best", _dedup_sort_key())
        return join_salted(digests, groups, "text_sha256", "group", "left").select(
            "doc_id",
            F.when(is_new, min_sort_key["doc_id"])
            .otherwise(F.col("holder.keep_id"))
            .alias("keep_id"),
            (F.coalesce("rows", F.lit(1)) + (~is_new).cast("bigint")).alias(
                "group_size"
            ),
            (is_new & (min_sort_key == _dedup_sort_key())).alias("kept"),
            "text_sha256",
        )

    def insert(self, docs: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Index the new texts in `docs`. Return the updated index and the results of `judge`."""
        results = stage(self.judge(docs), "verdicts")
        new_keys = results.filter("kept").select(_digest(), "text_sha256", "keep_id")
        duplicates = stage(
            results.filter("NOT kept AND NOT doc_id <=> keep_id"), "copies"
        )
        content = join_with_prefilter(
            _normalised(docs), duplicates, ["doc_id", "text_sha256"], "left_anti"
        )
        keys = self.keys.union(new_keys)
        updated = replace(
            self,
            keys=keys,
            new_content=(*self.new_content, content.select(*CONTENT_KEY)),
        )
        return updated._with_marks(new_keys, inserting=True), results

    def delete(self, ids: DataFrame) -> DigestIndex:
        """Return an index without the texts whose canonical `doc_id` is in `ids`.

        Deleted texts count as new again, and IDs not in the index are ignored. The content remains
        in its segment until `compact` runs, but is never matched.
        """
        delete_ids = stage(
            ids.select(F.col("doc_id").cast("bigint").alias("keep_id")), "holders"
        )
        deleted_keys = join_with_prefilter(
            self.keys, delete_ids, ["keep_id"], "left_semi"
        )
        keys = join_with_prefilter(self.keys, delete_ids, ["keep_id"], "left_anti")
        return replace(self, keys=keys)._with_marks(deleted_keys, inserting=False)

    def compact(self) -> DigestIndex:
        """Return an equivalent index with a single segment containing each live text once.

        Every insert adds a segment that later lookups must scan, so compact periodically. This
        shuffles all live content. Files from earlier snapshots are left untouched.
        """
        if not (segments := self._segments()):
            return self
        stored = union_all(segments).withColumn("text_sha256", F.sha2("content", 256))
        live = stored.dropDuplicates(["text_sha256"]).join(
            self.keys, "text_sha256", "left_semi"
        )
        return replace(self, saved_content={}, new_content=(live.select(*CONTENT_KEY),))

    def _segments(self) -> list[DataFrame]:
        saved = (
            segment.read(self.keys.sparkSession)
            for segment in self.saved_content.values()
        )
        return [*saved, *self.new_content]

    def _screen(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the digests of all distinct rows and the IDs of rows that hit a filter."""
        metadata = _normalised(docs).drop("content")
        digests = stage(metadata.groupBy(*metadata.columns).count(), "digests")
        probes = digests.select("digest", "count").mapInArrow(
            _cap_digest_copies, "digest bigint"
        )
        hits = stage(
            self._beside_filters(probes).applyInArrow(_probe_filter, "hit bigint"),
            "hits",
        )
        candidates = join_salted(digests, hits, "digest", "hit", "left_semi")
        return digests, stage(candidates.select("doc_id"), "suspects")

    def _with_holders(self, groups: DataFrame) -> DataFrame:
        """Add the canonical document (`holder`) to each group whose content matches a live text."""
        if not (segments := self._segments()):
            return groups.withColumn(
                "holder", F.lit(None).cast("struct<keep_id: bigint>")
            )
        groups = stage(groups, "hit_content")
        stored = union_all(segments).filter(build_membership_filter(groups, ["digest"]))
        verified = groups.join(stored, list(CONTENT_KEY), "left_semi").select(
            "text_sha256"
        )
        live = join_with_prefilter(
            self.keys, stage(verified, "verified"), ["text_sha256"], "left_semi"
        )
        canonical_ids = live.select("text_sha256", F.struct("keep_id").alias("holder"))
        return groups.join(canonical_ids, "text_sha256", "left")

    def _with_marks(self, changed_keys: DataFrame, inserting: bool) -> DigestIndex:
        """Update the filters to match `keys`. Only overflowed shards are rebuilt from `keys`."""

        def update_filter(
            shard: tuple, digests: pa.Table, stored: pa.Table
        ) -> pa.Table:
            cuckoo_filter = _deserialize_filter(stored)
            values = digests["digest"].to_numpy()
            if inserting:
                return _serialize_filter(
                    shard, cuckoo_filter if cuckoo_filter.insert(values) else None
                )
            cuckoo_filter.delete(values)
            return _serialize_filter(shard, cuckoo_filter)

        def rebuild_filter(shard: tuple, keys: pa.Table) -> pa.Table:
            return _serialize_filter(shard, CuckooFilter.of(keys["digest"].to_numpy()))

        updated = stage(
            self._beside_filters(changed_keys).applyInArrow(update_filter, FILTERS_DDL),
            "filters",
        )
        overflowed = stage(
            updated.filter("slots IS NULL").select("shard"), "overflowed"
        )
        keys = self._sharded(self.keys).join(overflowed, "shard", "left_semi")
        rebuilt = stage(
            keys.groupBy("shard").applyInArrow(rebuild_filter, FILTERS_DDL), "filters"
        )
        return replace(self, filters=updated.filter("slots IS NOT NULL").union(rebuilt))

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.select((F.col("digest") % self.shards).alias("shard"), "digest")

    def _beside_filters(self, df: DataFrame):
        return self._sharded(df).groupBy("shard").cogroup(self.filters.groupBy("shard"))


def _normalised(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    content = reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    doc_id = F.col("doc_id").cast("bigint")
    return (
        docs.select(
            doc_id,
            F.length(text).alias("length"),
            content.alias("content"),
            *extra_cols,
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("digest", _digest())
    )


def _digest() -> Column:
    """Return the first 60 bits of `text_sha256` as a bigint."""
    return (
        F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint").alias("digest")
    )


def _dedup_sort_key() -> Column:
    """Return the sort key for ranking duplicates. The row with the smallest key is kept."""
    longest_first = -F.col("length")
    nulls_last = F.col("doc_id").isNull()
    return F.struct(
        longest_first.alias("shortness"), nulls_last.alias("lacks_id"), "doc_id"
    )


def _cap_digest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each digest at most twice per batch to limit skew. Two copies are enough for a hit."""
    for batch in batches:
        digests, inverse = np.unique(batch["digest"].to_numpy(), return_inverse=True)
        counts = np.bincount(inverse, batch["count"].to_numpy()).astype(np.int64)
        yield pa.record_batch({"digest": np.repeat(digests, np.minimum(counts, 2))})


def _probe_filter(arrivals: pa.Table, stored: pa.Table) -> pa.Table:
    digests = arrivals["digest"].to_numpy()
    is_hit = _deserialize_filter(stored).contains(digests) | flag_probable_duplicates(
        digests
    )
    return pa.table({"hit": np.unique(digests[is_hit])})


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(*stored["slots"].to_pylist())


def _serialize_filter(shard: tuple, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    slots = pa.array([cuckoo_filter and bytes(cuckoo_filter)], pa.binary())
    return pa.table({"shard": [shard[0].as_py()], "slots": slots})
