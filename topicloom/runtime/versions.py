"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and is committed by writing a manifest. Readers use
the latest committed version, so a job that fails midway leaves the previous output current and can
safely be rerun. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.runtime.files import FileSystem

MANIFEST = "_manifest.json"

# Versions published by this process, keyed by directory. Only these are ever deleted.
_published_by_process: dict[str, set[int]] = defaultdict(set)


@dataclass(frozen=True)
class Version:
    """A numbered version directory with its tables and manifest metadata."""

    spark: SparkSession
    path: str
    number: int
    info: dict[str, Any]
    schemas: dict[str, Any] = field(default_factory=dict)

    def write_table(
        self,
        rows: DataFrame,
        name: str = "",
        *,
        folders: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``rows`` as Parquet. ``name`` is optional if the version has a single table.

        ``folders`` lists the partition columns, and ``options`` are passed to the writer.
        """
        writer = rows.write.options(**(options or {})).partitionBy(*folders)
        writer.parquet(f"{self.path}/{name}")
        self.schemas[name] = rows.schema.jsonValue()

    def table(self, name: str = "") -> DataFrame:
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


class VersionedFolder:
    """A directory of versions in which the latest committed version is current.

    An instance lists the directory only until its first publish. After that it counts from the last
    published version, so reusing it keeps the cost of each streaming micro-batch constant.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._last_published = 0

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in self._numbers():
            path = self.path_of(number)
            if self._files.exists(f"{path}/{MANIFEST}"):
                manifest = self._files.read_json(f"{path}/{MANIFEST}")
                yield Version(
                    self._spark, path, number, manifest["info"], manifest["schemas"]
                )

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self._files.root} holds no complete version")
        return version

    @contextmanager
    def publish(self, *, keep_earlier: bool = False, **info: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        Earlier versions published by this process are deleted unless ``keep_earlier`` is set.
        Versions from previous runs stay on disk but are no longer read.
        """
        number = next(self._numbers(), 0) + 1
        staged = Version(self._spark, self.path_of(number), number, info)
        yield staged
        self._files.write_json(
            f"{staged.path}/{MANIFEST}",
            {"info": staged.info, "schemas": staged.schemas},
        )
        self._last_published = number
        _published_by_process[self._files.root].add(number)
        if not keep_earlier:
            self.keep_only([number])

    def keep_only(self, numbers: Collection[int]) -> None:
        """Delete the versions this process published here, except those in ``numbers``."""
        published = _published_by_process[self._files.root]
        for number in published.difference(numbers):
            self._files.remove(self.path_of(number))
            published.remove(number)

    def path_of(self, number: int) -> str:
        return f"{self._files.root}/v{number:06d}"

    def _numbers(self) -> Iterator[int]:
        """Yield existing version numbers, committed or not, in descending order."""
        number, exists = self._last_published, self._files.exists
        if (
            not number
            or not exists(self.path_of(number))
            or exists(self.path_of(number + 1))
        ):
            number = math.inf
        while number < math.inf and exists(self.path_of(number)):
            yield number
            number -= 1
        names = self._files.names(self._files.root)
        listed_numbers = (
            int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)
        )
        yield from sorted((n for n in listed_numbers if n <= number), reverse=True)


def publish_table(rows: DataFrame, path: str, **info: Any) -> DataFrame:
    """Publish ``rows`` as the current version at ``path`` and return the stored table."""
    with VersionedFolder(rows.sparkSession, path).publish(**info) as version:
        version.write_table(rows)
    return version.table()


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table published at ``path``."""
    return VersionedFolder(spark, path).current().table()
