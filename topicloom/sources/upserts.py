"""Merge-on-read Parquet tables whose upsert cost scales with the changes, not the table size.

A table is partitioned into buckets by key hash. Each load writes one folder version containing the
changed rows of one or more tables; its manifest commits them atomically and lists the parts in each
bucket. Files are sorted by key hash and use small pages, so a lookup of a few keys reads only the
pages that contain them. Compaction is size-tiered: a part is rewritten only once the newer parts
together are at least as large, so write amplification is logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from topicloom.operators.joins import broadcast_if_small
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.files import FileSystem
from topicloom.runtime.limits import store_buckets
from topicloom.runtime.versions import Version, VersionedFolder

COMPACT_AFTER = 16

# A bucket's parts, oldest first, as [version number, size in bytes] pairs.
Parts = list[list[int]]

_HASH_BITS = 40
_FILE_OPTIONS = {
    "parquet.page.row.count.limit": "128",
    "parquet.enable.dictionary": "false",
}
_SMALL_PART_BYTES = 1 << 20
# Predicate pushdown is used for at most this many keys, given at least this many bytes per key.
_MAX_PUSHDOWN_KEYS = 2_000
_BYTES_PER_PUSHDOWN_KEY = 4 << 10


@dataclass(frozen=True)
class KeyedTable:
    """A table's schema, its non-null key, and the function that merges rows with the same key.

    ``merge`` must be commutative and associative: input order and grouping must not matter.
    """

    schema: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    @property
    def key_hash(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        key_columns = (col(name).cast(schema[name].dataType) for name in self.key)
        return shiftrightunsigned(xxhash64(*key_columns), 64 - _HASH_BITS)

    def bucket(self, buckets: int) -> Column:
        """Assign buckets by hash range, so a hash can match the pages of only one bucket."""
        return shiftright(self.key_hash * buckets, _HASH_BITS)


def counter_table(key_schema: str, *counts: str) -> KeyedTable:
    """Define a table whose ``counts`` columns are summed per key across upserts."""
    key_columns = StructType.fromDDL(key_schema).names
    return KeyedTable(
        ", ".join([key_schema, *(f"{count} bigint" for count in counts)]),
        key_columns,
        lambda df: df.groupBy(*key_columns).agg(
            *(F.sum(count).alias(count) for count in counts)
        ),
    )


class UpsertStore:
    """A set of named, keyed tables stored in one folder.

    A bucket's newest parts are compacted once there are ``compact_after`` of them. ``buckets`` sets
    the bucket count for new tables and defaults to the session configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, KeyedTable],
        compact_after: int = COMPACT_AFTER,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._tables = tables
        self._compact_after = compact_after
        self._buckets = buckets

    def last_load(self) -> Mapping[str, Any]:
        """Return the metadata of the last committed load, or an empty mapping for a new store."""
        version = self._folder.latest()
        return version.info if version else {}

    def upsert(self, changes: Mapping[str, DataFrame], **info: Any) -> None:
        """Atomically upsert changes (one row per key) into all tables and record ``info``."""
        parts_by_table = {name: self._parts(name) for name in self._tables}
        with self._folder.publish(
            keep_earlier=True, parts=parts_by_table, **info
        ) as version:
            for name in self._tables:
                parts_by_table[name] = self._write(
                    name, changes[name], parts_by_table[name], version
                )
        referenced_versions = {
            number
            for table in parts_by_table.values()
            for parts in table
            for number, _ in parts
        }
        self._folder.keep_only(referenced_versions | {version.number})

    def read(self, name: str) -> DataFrame:
        """Read a table's current state, shuffling only the rows of keys with unmerged changes."""
        table = self._tables[name]
        bucket_parts = list(enumerate(self._parts(name)))
        compacted = self._scan(
            name, ((bucket, parts) for bucket, parts in bucket_parts if len(parts) == 1)
        )
        if all(len(parts) < 2 for _, parts in bucket_parts):
            return compacted
        base = self._scan(
            name,
            ((bucket, parts[:1]) for bucket, parts in bucket_parts if len(parts) > 1),
        )
        changes = self._scan(
            name, ((bucket, parts[1:]) for bucket, parts in bucket_parts)
        )
        changed_keys = broadcast_if_small(changes.select(*table.key))
        key_columns = list(table.key)
        merged = table.merge(
            base.join(changed_keys, key_columns, "left_semi").unionByName(changes)
        )
        return compacted.unionByName(
            base.join(changed_keys, key_columns, "left_anti")
        ).unionByName(merged)

    def unmerged(self, name: str) -> DataFrame:
        """Return all stored rows unmerged. Same as :meth:`read` if no key was loaded twice."""
        return self._scan(name, enumerate(self._parts(name)))

    def keys(self, name: str) -> DataFrame:
        """Return a table's distinct keys."""
        return self.unmerged(name).select(*self._tables[name].key).distinct()

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the merged rows for ``keys``. For small key sets, only matching pages are read."""
        table = self._tables[name]
        parts = self._parts(name)
        if not any(parts):
            return self._scan(name, [])
        lookup_keys = keys.select(*table.key).distinct()
        buckets, n_keys = lookup_keys.agg(
            collect_set(table.bucket(len(parts))), F.count("*")
        ).first()
        stored_bytes = sum(size for bucket in buckets for _, size in parts[bucket])
        use_pushdown = (
            0
            < n_keys
            <= min(_MAX_PUSHDOWN_KEYS, stored_bytes // _BYTES_PER_PUSHDOWN_KEY)
        )
        hashes = (
            lookup_keys.agg(collect_set(table.key_hash)).first()[0]
            if use_pushdown
            else None
        )
        rows = self._scan(name, ((bucket, parts[bucket]) for bucket in buckets), hashes)
        return table.merge(
            rows.join(broadcast_if_small(lookup_keys), list(table.key), "left_semi")
        )

    def _write(
        self, name: str, changes: DataFrame, buckets: list[Parts], version: Version
    ) -> list[Parts]:
        """Write the changes, compacting any eligible parts, and return each bucket's parts."""
        table = self._tables[name]
        path = f"{version.path}/{name}"
        active_parts = [parts[: self._staying(parts)] for parts in buckets]
        rows = changes.to(StructType.fromDDL(table.schema))
        if active_parts != buckets:
            parts_to_compact = (
                parts[len(retained) :] for parts, retained in zip(buckets, active_parts)
            )
            rows = table.merge(
                rows.unionByName(self._scan(name, enumerate(parts_to_compact)))
            )
        (
            rows.withColumns(
                {"key_hash": table.key_hash, "bucket": table.bucket(len(buckets))}
            )
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "key_hash")
            .write.options(**_FILE_OPTIONS)
            .parquet(path, partitionBy="bucket")
        )
        filesystem = FileSystem(self._spark, path)
        for folder in filesystem.names(path):
            if folder.startswith("bucket="):
                part = [version.number, filesystem.total_size(f"{path}/{folder}")]
                active_parts[int(folder.removeprefix("bucket="))].append(part)
        return active_parts

    def _staying(self, parts: Parts) -> int:
        """Return how many of a bucket's oldest parts are excluded from compaction."""
        sizes = [max(size, _SMALL_PART_BYTES) for _, size in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compact_from = next(eligible_indices, len(parts))
        return (
            compact_from
            if len(parts) - compact_from >= self._compact_after
            else len(parts)
        )

    def _parts(self, name: str) -> list[Parts]:
        if load := self.last_load():
            return load["parts"][name]
        return [[] for _ in range(self._buckets or store_buckets(self._spark))]

    def _scan(
        self,
        name: str,
        buckets: Iterable[tuple[int, Parts]],
        hashes: Sequence[int] | None = None,
    ) -> DataFrame:
        schema = self._tables[name].schema
        folders = [
            f"{self._folder.path_of(version_number)}/{name}/bucket={bucket}"
            for bucket, parts in buckets
            for version_number, _ in parts
        ]
        if not folders:
            return create_local_dataframe(self._spark, [], schema)
        rows = self._spark.read.schema(f"{schema}, key_hash bigint").parquet(*folders)
        return (rows.filter(_any_hash_sql(hashes)) if hashes else rows).drop("key_hash")


def _any_hash_sql(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree of ``key_hash`` equality predicates.

    Parquet's page index would treat an IN list as one range from its minimum to its maximum.
    """
    if len(hashes) == 1:
        return f"key_hash = {hashes[0]}L"
    return f"({_any_hash_sql(hashes[::2])} OR {_any_hash_sql(hashes[1::2])})"
