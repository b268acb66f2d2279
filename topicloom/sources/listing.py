"""A lazy data source that lists the file paths in a directory tree.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot, and
they hold the whole listing in one process. This source inspects a bounded part of the tree during
planning and distributes its directories across tasks, which emit paths one page at a time.

The source yields paths only, so a filter on ``path`` runs before any stat or read. It does not
implement ``pushFilters``: Spark 4.1 reuses the splits of the last pushed filter for every plan over
the same DataFrame, so a second query on it would silently lose rows. Include patterns are passed as
a source option instead, and directories that cannot contain a match are pruned.

On remote storage, the Arrow client returns a whole directory at once; only the Hadoop client
paginates. Hadoop therefore lists the tree top-down while it is small or its directories are large.
Once enough normal-sized directories have been seen, tasks list the remaining ones.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, islice
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.files import FileSystem
from topicloom.runtime.storage import scratch_path
from topicloom.sources.patterns import ALL_FILES, PathPatterns

Item = TypeVar("Item")

_NAMES_PER_PAGE = 1024
_NAMES_PER_STORED_PAGE = 100_000
_DIRECTORIES_PLANNED = 1024
_STRIPES = 64
# Remote listing moves to tasks after this many single-page directories, or entries in them.
_DIRECTORIES_PROBED = 128
_MAX_PROBED_NAMES = 16_384
_PATH_SIZE_SCHEMA = "path string, n_bytes bigint"


class DirectoryWalk(NamedTuple):
    """A directory to list, with a trailing slash unless it is the root.

    A ``deep`` walk is recursive. Entries are hash-partitioned into ``stripes`` buckets, and the
    walk covers only bucket ``stripe``.
    """

    directory: str
    deep: bool
    stripe: int = 0
    stripes: int = 1


class FolderPaths(DataSource):
    """Data source listing the relative ``path`` of every regular file, in at most ``splits`` tasks.

    The ``include`` option, a JSON list of patterns, prunes directories that cannot contain a match.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_paths"

    def schema(self) -> str:
        return "path string"

    def reader(self, schema: object) -> DataSourceReader:
        patterns = PathPatterns(json.loads(self.options.get("include", "[]")))
        return _PathReader(
            self.options["path"], int(self.options.get("splits", 1)), patterns
        )


class _PathReader(DataSourceReader):
    def __init__(self, location: str, splits: int, wanted: PathPatterns):
        self._location = location
        self._splits = splits
        self._wanted = wanted

    def partitions(self) -> list[InputPartition]:
        walks = plan_walks(*open_location(self._location), self._wanted)
        num_splits = min(self._splits, len(walks))
        return [InputPartition(walks[i::num_splits]) for i in range(num_splits)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(self._location)
        listings = (
            iter_walk_paths(filesystem, root, walk, self._wanted)
            for walk in partition.value
        )
        for page in _paginate(chain.from_iterable(listings), _NAMES_PER_PAGE):
            yield pa.record_batch({"path": pa.array(page, pa.string())})


def list_paths(
    spark: SparkSession, folder: str, wanted: PathPatterns = ALL_FILES
) -> DataFrame:
    """Recursively list the relative, unescaped ``path`` of each regular file matching ``wanted``.

    On remote storage, the result also has ``n_bytes``, and upper directories are listed eagerly.
    """
    store = FileSystem(spark, folder)
    if not store.exists(store.root):
        raise FileNotFoundError(store.root)
    if not store.root.startswith("file:"):
        return wanted.choose(_list_remote_files(spark, store, wanted))
    spark.dataSource.register(FolderPaths)
    reader = spark.read.format(FolderPaths.name()).option(
        "include", json.dumps(wanted.patterns)
    )
    return wanted.choose(
        reader.load(store.root, splits=spark.sparkContext.defaultParallelism)
    )


def plan_walks(
    filesystem: fs.FileSystem, root: str, wanted: PathPatterns = ALL_FILES
) -> list[DirectoryWalk]:
    """Plan walks that cover every file exactly once, using the first page of each upper directory."""

    def list_first_page(directory: str) -> list[str]:
        return list(
            islice(_entries(filesystem, f"{root}/{directory}"), _NAMES_PER_PAGE)
        )

    walks, pending_dirs, budget = [], [""], _DIRECTORIES_PLANNED
    with ThreadPoolExecutor() as pool:
        while 0 < len(pending_dirs) <= budget:
            level, pending_dirs, budget = pending_dirs, [], budget - len(pending_dirs)
            for directory, page in zip(level, pool.map(list_first_page, level)):
                subdirs = [directory + name for name in page if name.endswith("/")]
                if len(page) < _NAMES_PER_PAGE:
                    walks.append(DirectoryWalk(directory, deep=False))
                    pending_dirs += filter(wanted.may_hold, subdirs)
                else:
                    stripes = min(max(len(subdirs), 1), _STRIPES)
                    walks += [
                        DirectoryWalk(directory, True, stripe, stripes)
                        for stripe in range(stripes)
                    ]
    return walks + [DirectoryWalk(directory, deep=True) for directory in pending_dirs]


def iter_walk_paths(
    filesystem: fs.FileSystem,
    root: str,
    walk: DirectoryWalk,
    wanted: PathPatterns = ALL_FILES,
) -> Iterator[str]:
    """Yield the relative path of each file covered by ``walk``."""
    for name in _entries(filesystem, f"{root}/{walk.directory}"):
        if zlib.crc32(os.fsencode(name)) % walk.stripes != walk.stripe:
            continue
        if not name.endswith("/"):
            yield walk.directory + name
        elif walk.deep and wanted.may_hold(walk.directory + name):
            yield from iter_walk_paths(
                filesystem,
                root,
                DirectoryWalk(walk.directory + name, deep=True),
                wanted,
            )


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, host, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.S
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, prefix = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, prefix.rstrip("/") + path


def _entries(filesystem: fs.FileSystem, directory: str) -> Iterator[str]:
    """Yield a directory's entry names, with a trailing slash on subdirectories."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name if entry.is_file() else f"{entry.name}/"
    else:
        for info in filesystem.get_file_info(fs.FileSelector(directory)):
            yield info.base_name if info.is_file else f"{info.base_name}/"


def _list_remote_files(
    spark: SparkSession, store: FileSystem, wanted: PathPatterns
) -> DataFrame:
    """Stage the driver's listing of the upper directories as Parquet, and list the rest in tasks."""
    staging_path = scratch_path(spark, "listing")
    location = store.root
    for page in chain(
        [[]],
        _paginate(_iter_upper_level_entries(store, wanted), _NAMES_PER_STORED_PAGE),
    ):
        create_local_dataframe(spark, page, _PATH_SIZE_SCHEMA).write.parquet(
            staging_path, mode="append"
        )
    entries = spark.read.schema(_PATH_SIZE_SCHEMA).parquet(staging_path)

    def list_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filesystem, root = open_location(location)
            listings = (
                _sized_paths(filesystem, root, subdir, wanted)
                for subdir in batch["path"].to_pylist()
            )
            for page in _paginate(chain.from_iterable(listings), _NAMES_PER_PAGE):
                yield pa.record_batch(
                    list(map(list, zip(*page))), names=["path", "n_bytes"]
                )

    pending_dirs = entries.filter("n_bytes IS NULL").repartition(
        spark.sparkContext.defaultParallelism
    )
    return entries.filter("n_bytes IS NOT NULL").union(
        pending_dirs.mapInArrow(list_subtrees, _PATH_SIZE_SCHEMA)
    )


def _iter_upper_level_entries(
    store: FileSystem, wanted: PathPatterns
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for files, breadth-first, and ``(path, None)`` for unlisted directories."""
    pending_dirs = deque([""])
    dirs_probed = 0
    names_probed = 0
    while (
        pending_dirs
        and dirs_probed < _DIRECTORIES_PROBED
        and names_probed < _MAX_PROBED_NAMES
    ):
        directory, num_entries = pending_dirs.popleft(), 0
        for num_entries, (name, size) in enumerate(
            store.entries(f"{store.root}/{directory}"), 1
        ):
            if size is not None:
                yield directory + name, size
            elif not wanted.may_hold(f"{directory}{name}/"):
                continue
            elif len(pending_dirs) < _DIRECTORIES_PLANNED:
                pending_dirs.append(f"{directory}{name}/")
            else:
                yield f"{directory}{name}/", None
        if num_entries <= _NAMES_PER_PAGE:
            dirs_probed = dirs_probed + 1
            names_probed = names_probed + num_entries
    yield from ((directory, None) for directory in pending_dirs)


def _sized_paths(
    filesystem: fs.FileSystem, root: str, directory: str, wanted: PathPatterns
) -> Iterator[tuple[str, int]]:
    for info in filesystem.get_file_info(
        fs.FileSelector(f"{root.rstrip('/')}/{directory}")
    ):
        if info.is_file:
            yield directory + info.base_name, info.size
        elif wanted.may_hold(subdir := f"{directory}{info.base_name}/"):
            yield from _sized_paths(filesystem, root, subdir, wanted)


def _paginate(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    iterator = iter(items)
    while page := list(islice(iterator, size)):
        yield page
