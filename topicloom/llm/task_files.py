"""File I/O from within Spark tasks, for formats that Spark cannot write natively.

A task may run more than once, so files get their final name only when complete, names include a
content hash, and readers open only the files listed in a manifest table that Spark has committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from topicloom.sources.folders import open_location

Item = TypeVar("Item")

_FILES_PER_TASK = 2


def write_file(
    folder: str, file_index: int, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Write a part file and return its name. Names sort by partition id, then ``file_index``."""
    fs, root = open_location(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.pending"
    hasher = xxhash.xxh3_64()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            hasher.update(chunk)
    name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{hasher.hexdigest()}{suffix}"
    fs.move(temp_path, f"{root}/{name}")
    return name


def open_file(location: str) -> pa.NativeFile:
    fs, path = open_location(location)
    return fs.open_input_stream(path, compression=None)


def batch_by_file_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], file_bytes: int
) -> Iterator[tuple[int, Iterator[Item]]]:
    """Lazily split a stream into numbered batches of about ``file_bytes``, without buffering."""
    total_bytes = 0

    def assign_file_index(item: Item) -> int:
        nonlocal total_bytes
        file_index, total_bytes = total_bytes // file_bytes, total_bytes + size_fn(item)
        return file_index

    return enumerate(batch for _, batch in groupby(items, assign_file_index))


def repartition_files(manifest: DataFrame, count: int) -> DataFrame:
    """Repartition a manifest of ``count`` files for parallelism, as each is costly to process."""
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(
        max(1, min(count, parallelism), count // _FILES_PER_TASK)
    )
