"""Read text files of any size as numbered lines, and write numbered lines as text files."""

from __future__ import annotations

import codecs
import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    explode,
    expr,
    forall,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    when,
)

from topicloom.operators.ordering import add_global_row_number
from topicloom.runtime.batches import (
    Columns,
    derive_columns_lazily,
    create_local_dataframe,
)
from topicloom.runtime.files import FileSystem
from topicloom.sources.folders import Folder, list_files
from topicloom.sources.listing import open_location

# Spark pads part file numbers to five digits; beyond that, the names would sort out of order.
_MAX_ORDERED_FILES = 100_000
_MAX_SPLIT_BYTES = 8 << 20
_LINE_END = re.compile(rb"\r?\n|\r(?!\Z)")
_COMPRESSED_FILE_PATTERN = r"\.(bz2|gz|zst)$"
# Hadoop's local file system creates a checksum sidecar for every file it writes.
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc$"


def read_lines(spark: SparkSession, source: Folder | str) -> DataFrame:
    """Read a file or folder as ``(file_name, line_no, line)``, numbered from 1 in each file.

    File names are relative and unescaped, and may start with an underscore or a dot. Files ending
    in ``.gz``, ``.bz2`` or ``.zst`` are decompressed, and a UTF-8 byte order mark is stripped.
    """
    location, files = _files(spark, source)
    files = files.filter(~col("path").rlike(_CHECKSUM_FILE_PATTERN))
    is_compressed = col("path").rlike(_COMPRESSED_FILE_PATTERN)
    uncompressed_lines = _read_numbered_lines(
        location, files.filter(~is_compressed)
    ).drop("is_text")
    lines = uncompressed_lines.union(
        _read_compressed_lines(location, files.filter(is_compressed))
    )
    has_bom = (col("line_no") == 1) & (substring("line", 1, 3) == lit(codecs.BOM_UTF8))
    line = (
        when(has_bom, expr("substring(line, 4)")).otherwise(col("line")).cast("string")
    )
    return lines.select(col("path").alias("file_name"), "line_no", line.alias("line"))


def scan_lines(spark: SparkSession, folder: Folder | str) -> DataFrame:
    """Return unmodified ``(path, line_no, line)`` rows for files that are entirely valid UTF-8.

    Reading is lazy, and filters on ``path`` are pushed down so that only matching files are read.
    """
    lines = _read_numbered_lines(*_files(spark, folder)).filter("is_text")
    return lines.selectExpr("path", "line_no", "string(line)")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_ordered_lines` output as ``(line_no, line)``, numbered across files."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    return add_global_row_number(lines, lines.columns[:3], "line_no", 1).select(
        "line_no", "line"
    )


def write_ordered_lines(lines: DataFrame, path: str) -> None:
    """Write rows already sorted by ``line_no`` to text files whose names sort in that order."""
    if lines.rdd.getNumPartitions() > _MAX_ORDERED_FILES:
        repartitioned = lines.repartitionByRange(_MAX_ORDERED_FILES, "line_no")
        lines = repartitioned.sortWithinPartitions("line_no")
    lines.select("line").write.text(path)


def _files(spark: SparkSession, source: Folder | str) -> tuple[str, DataFrame]:
    """Return the base directory and a relative ``(path, n_bytes)`` listing for a file or folder."""
    filesystem = FileSystem(spark, Folder.of(source).path)
    size = filesystem.file_size(filesystem.root)
    if size is None:
        return filesystem.root, list_files(spark, source)
    location, name = posixpath.split(filesystem.root)
    return location, create_local_dataframe(
        spark, [(name, size)], "path string, n_bytes bigint"
    )


def _read_numbered_lines(location: str, files: DataFrame) -> DataFrame:
    """Return ``(path, line_no, line, is_text)``, where ``is_text`` means the whole file is UTF-8.

    Large files are read as parallel splits in two passes; the first counts each split's lines.
    """
    spark = files.sparkSession
    file_window = Window.partitionBy("path")
    split_size = _get_split_size(spark)
    is_text = forall("lines", lambda line: is_valid_utf8(line.cast("string")))
    small_files = files.filter(col("n_bytes").between(1, split_size)).withColumn(
        "start", lit(0)
    )
    small_file_lines = _read_split_lines(location, small_files).withColumns(
        {"before": lit(0), "is_text": is_text}
    )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = (
        files.filter(col("n_bytes") > split_size)
        .withColumn(
            "start", explode(sequence(lit(0), col("n_bytes") - 1, lit(split_size)))
        )
        .withColumn("n_bytes", least(lit(split_size), col("n_bytes") - col("start")))
        .repartition(n_partitions, "path", "start")
    )
    splits_with_line_offsets = (
        _read_split_lines(location, splits)
        .select(*splits.columns, F.size("lines").alias("n"), is_text.alias("is_text"))
        .withColumn("before", F.sum("n").over(file_window.orderBy("start")) - col("n"))
        .withColumn("is_text", every("is_text").over(file_window))
        .drop("n")
        .repartition(n_partitions, "path", "start")
    )
    return (
        small_file_lines.unionByName(
            _read_split_lines(location, splits_with_line_offsets)
        )
        .selectExpr("path", "before", "is_text", "posexplode(lines) AS (place, line)")
        .selectExpr("path", "before + place + 1 AS line_no", "line", "is_text")
    )


def _read_split_lines(location: str, splits: DataFrame) -> DataFrame:
    """Add a ``lines`` column with the lines that start in each ``(path, start, n_bytes)`` split."""

    def read_batch(batch: pa.RecordBatch) -> Columns:
        filesystem, root = open_location(location)
        lines = [
            _lines_of_split(filesystem, root, **split) for split in batch.to_pylist()
        ]
        return {"lines": pa.array(lines, pa.list_(pa.binary()))}

    input_columns = ["n_bytes", "path", "start"]
    return derive_columns_lazily(
        splits, input_columns, read_batch, "lines array<binary>", _MAX_SPLIT_BYTES
    )


def _read_compressed_lines(location: str, compressed_files: DataFrame) -> DataFrame:
    """Read compressed files as ``(path, line_no, line)``, in chunks of a few megabytes."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(
                filesystem.open_input_stream(f"{root}/{path}")
            ) as stream:
                line_offset = 0
                while lines := (
                    stream.read(_MAX_SPLIT_BYTES) + stream.readline()
                ).splitlines():
                    columns = {
                        "path": pa.repeat(path, len(lines)),
                        "line_no": line_offset + 1 + np.arange(len(lines)),
                        "line": pa.array(lines, pa.binary()),
                    }
                    yield pa.record_batch(columns)
                    line_offset += len(lines)

    return compressed_files.mapInArrow(
        read_partition, "path string, line_no bigint, line binary"
    )


def _get_split_size(spark: SparkSession) -> int:
    """Return the session's file split size in bytes, capped to limit memory use per task."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size).groups()
    return min(int(number) << 10 * ["", *"kmgtp"].index(unit), _MAX_SPLIT_BYTES)


def _lines_of_split(
    filesystem: fs.FileSystem, root: str, path: str, start: int, n_bytes: int
) -> list[bytes]:
    with filesystem.open_input_file(f"{root}/{path}") as file:
        read_start = _next_line_start(file, start, start + n_bytes)
        if read_start >= start + n_bytes:
            return []
        read_end = _next_line_start(file, start + n_bytes, file.size())
        return file.read_at(read_end - read_start, read_start).splitlines()


def _next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the byte offset of the first line that starts at or after ``offset``.

    The result is at least ``limit`` if no such line starts before ``limit``.
    """
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, limit, io.DEFAULT_BUFFER_SIZE):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        if line_end := _LINE_END.search(
            file.read_at(io.DEFAULT_BUFFER_SIZE + 1, chunk_start)
        ):
            return chunk_start + line_end.end()
    return limit
