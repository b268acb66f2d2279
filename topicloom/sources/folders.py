"""Read a directory tree as a corpus with one document per file, including hidden and empty files.

Paths are listed first and distributed across tasks, which then stat and read the files. Both steps
are expressions over ``path``, so Spark pushes path filters down and never opens excluded files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    is_valid_utf8,
    size,
    sort_array,
    split,
    struct,
    when,
)

from topicloom.operators.ordering import add_exclusive_prefix_sum
from topicloom.runtime.batches import Columns, derive_columns, derive_columns_lazily
from topicloom.runtime.files import FileSystem
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import publish_table
from topicloom.sources.listing import list_paths, open_location
from topicloom.sources.patterns import PathPatterns

OK, NOT_UTF8 = "ok", "not_utf8"

_MAX_CONCURRENT_REQUESTS = 8
_BYTES_PER_TASK = 128 << 20
_BYTES_AT_A_TIME = 16 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


@dataclass(frozen=True, eq=False)
class Folder:
    """An input directory and its read options. Functions that accept one also accept a plain path.

    Attributes:
        path: location of the directory.
        charsets: encodings to try when decoding text, in order.
        listing: a DataFrame with the relative ``path`` and optionally ``n_bytes`` of each file to
            read, such as an object store inventory. If set, the directory itself is not listed.
        include: glob patterns such as ``*/2025-0?/**``, see :class:`PathPatterns`. If set, only
            files matching a pattern are read, and directories that cannot contain one are pruned.
    """

    path: str
    charsets: Sequence[str] = ("UTF-8",)
    listing: DataFrame | None = None
    include: Sequence[str] = ()

    @classmethod
    def of(cls, folder: Folder | str) -> Folder:
        return folder if isinstance(folder, cls) else cls(folder)

    @property
    def patterns(self) -> PathPatterns:
        return PathPatterns(self.include)


def list_files(spark: SparkSession, folder: Folder | str) -> DataFrame:
    """Recursively list regular files as ``(path, n_bytes)``, partitioned evenly across tasks."""
    folder = Folder.of(folder)
    listing = _list_partitioned_paths(spark, folder)
    if "n_bytes" in listing.columns:
        return listing.selectExpr("path", "bigint(n_bytes)")
    fetch_sizes = _make_batch_fetcher(spark, folder, _size_of, "n_bytes")
    return derive_columns_lazily(
        listing.select("path"),
        ["path"],
        fetch_sizes,
        "n_bytes bigint",
        _BYTES_AT_A_TIME,
    )


def stat_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one ``(path, n_bytes, stamp)`` row per file, where ``stamp`` is its modification time.

    A listing that includes ``n_bytes`` may supply its own ``stamp``, such as an object's ETag.
    """
    listing = _list_partitioned_paths(spark, folder)
    if {"n_bytes", "stamp"} <= set(listing.columns):
        stats = expr(
            "max(struct(bigint(n_bytes) AS n_bytes, string(stamp) AS stamp)) AS file"
        )
        return listing.groupBy("path").agg(stats).select("path", "file.*")
    paths = listing.select("path").distinct()
    fetch_stats = _make_batch_fetcher(spark, folder, _stat_file, "file")
    stats = derive_columns_lazily(
        paths, ["path"], fetch_stats, "file array<bigint>", _BYTES_AT_A_TIME
    )
    return stats.selectExpr("path", "file[0] AS n_bytes", "string(file[1]) AS stamp")


def corpus_manifest(spark: SparkSession, folder: Folder | str) -> DataFrame:
    """Return each file's ``path``, ``folder``, ``file_name``, ``depth`` and ``n_bytes``."""
    parts = split("path", "/")
    depth = size(parts) - 1
    return list_files(spark, folder).select(
        "path",
        array_join(F.slice(parts, 1, depth), "/").alias("folder"),
        element_at(parts, -1).alias("file_name"),
        depth.alias("depth"),
        "n_bytes",
    )


def read_files(
    spark: SparkSession, folder: Folder | str, in_order: bool = False
) -> DataFrame:
    """Read files as ``(path, n_bytes, content)``. Listing and reading are deferred until an action.

    With ``in_order``, the directory is listed eagerly, and the files are sorted by path into
    partitions of roughly equal size.
    """
    listing = list_files(spark, folder)
    read_batch = _make_batch_fetcher(spark, Folder.of(folder), _content_of, "content")
    partitioned = partition_by_size(listing, ["path"]) if in_order else listing
    return derive_columns_lazily(
        partitioned, ["n_bytes", "path"], read_batch, "content binary", _BYTES_AT_A_TIME
    )


def derive_from_files(
    spark: SparkSession,
    folder: Folder,
    compute: Callable[[pa.Array], Columns],
    added: str,
) -> DataFrame:
    """Return ``(path, n_bytes)`` ordered by path, plus the ``added`` columns derived from content.

    Each batch of files is read and passed to ``compute`` in the same Python worker, which avoids
    holding the content in a second worker.
    """
    read_batch = _make_batch_fetcher(spark, folder, _content_of, "content")
    partitioned = partition_by_size(list_files(spark, folder), ["path"])
    return derive_columns(
        partitioned.withColumn("_cost", col("n_bytes") + _FILE_OPEN_COST_BYTES),
        lambda batch: compute(read_batch(batch)["content"]),
        added,
        dropped=["_cost"],
        sized_by="_cost",
        budget=_BYTES_AT_A_TIME // 2,
    )


def partition_by_size(splits: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition files or file splits by ``order``, with roughly equal ``n_bytes`` per task."""
    splits = materialize(splits)
    cost = col("n_bytes") + _FILE_OPEN_COST_BYTES
    total_cost = splits.agg(F.sum(cost)).first()[0] or 1
    cores = splits.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(cores, math.ceil(total_cost / _BYTES_PER_TASK))
    split_struct = struct(*order, *splits.drop(*order).columns)
    return (
        add_exclusive_prefix_sum(splits, order, cost, "before")
        .groupBy(expr(f"before div {math.ceil(total_cost / num_tasks)}").alias("task"))
        .agg(sort_array(collect_list(split_struct)).alias("pieces"))
        .repartitionByRange(num_tasks, "task")
        .sortWithinPartitions("task")
        .select(inline("pieces"))
    )


def scan_corpus(
    spark: SparkSession, folder: Folder | str, quarantine: str | None = None
) -> DataFrame:
    """Read files as ``(path, n_bytes, status, text)``, with a null ``text`` for invalid UTF-8.

    Text is returned unchanged, including any byte order mark, and is not persisted. If
    ``quarantine`` is set, a separate pass first publishes the paths and bytes of invalid files there.
    """
    files = read_files(spark, folder)
    text = col("content").cast("string")
    is_utf8 = is_valid_utf8(text)
    if quarantine:
        publish_table(files.filter(~is_utf8), quarantine)
    return files.select(
        "path",
        "n_bytes",
        when(is_utf8, OK).otherwise(NOT_UTF8).alias("status"),
        when(is_utf8, text).alias("text"),
    )


def _list_partitioned_paths(spark: SparkSession, folder: Folder) -> DataFrame:
    if folder.listing is None:
        listing = list_paths(spark, folder.path, folder.patterns)
    else:
        listing = folder.patterns.choose(folder.listing)
    # Paths are far smaller than their files, so their size must not determine the partition count.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listing.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "path"
    )


def _make_batch_fetcher(
    spark: SparkSession,
    folder: Folder,
    fetch: Callable[[fs.FileSystem, str], object],
    name: str,
) -> Callable[[pa.RecordBatch], Columns]:
    """Return a function that concurrently fetches the column ``name`` for a batch of paths."""
    location = FileSystem(spark, folder.path).root

    def fetch_batch(batch: pa.RecordBatch) -> Columns:
        filesystem, root = open_location(location)
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            paths = batch["path"].to_pylist()
            return {
                name: pa.array(
                    pool.map(lambda path: fetch(filesystem, f"{root}/{path}"), paths)
                )
            }

    return fetch_batch


def _size_of(files: fs.FileSystem, path: str) -> int:
    return _stat_file(files, path)[0]


def _stat_file(files: fs.FileSystem, path: str) -> tuple[int, int]:
    info = files.get_file_info(path)
    if not info.is_file:
        raise FileNotFoundError(path)
    return info.size, info.mtime_ns


def _content_of(files: fs.FileSystem, path: str) -> bytes:
    with files.open_input_file(path) as file:
        return file.read()
