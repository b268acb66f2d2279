"""Incremental indexes. Each append is a new version that lists the earlier versions it extends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from topicloom.runtime.versions import Version, VersionedFolder


@contextmanager
def addition(folder: VersionedFolder) -> Iterator[Version]:
    """Publish an incremental version that extends the current one and inherits its metadata."""
    current = folder.current()
    metadata = {
        **current.info,
        "extends": [*current.info.get("extends", ()), current.number],
    }
    with folder.publish(keep_earlier=True, **metadata) as version:
        yield version


def read_full_table(folder: VersionedFolder, version: Version) -> DataFrame:
    """Read the rows of a version and of every version it extends."""
    paths = map(folder.path_of, [*version.info.get("extends", ()), version.number])
    return version.spark.read.schema(version.table().schema).parquet(*paths)
