import os
import uuid
from itertools import product
from pathlib import PurePosixPath

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, spark_partition_id

from tests.building import write_files
from topicloom.operators.analysis import Analyzer
from topicloom.runtime.batches import create_local_dataframe
from topicloom.sources import folders, listing, text_files
from topicloom.sources.folders import Folder
from topicloom.sources.mirror import FolderMirror
from topicloom.sources.patterns import PathPatterns

INCLUDED_FILES = {"a/.hidden": b"1\n2", "a/_b/c": b"long line\n" * 5, "a/empty": b""}
EXCLUDED_FILES = {"ab": b"x", "b/a/y": b"long line\n" * 5}


@pytest.fixture
def calls(monkeypatch, tmp_path):
    """Spy on a function called from Spark tasks; the spy returns a getter for the recorded paths."""

    def spy(module, name, path_arg):
        original = getattr(module, name)
        log_dir = tmp_path / name
        log_dir.mkdir()

        def wrapper(*args, **kwargs):
            (log_dir / uuid.uuid4().hex).write_text(
                {**dict(enumerate(args)), **kwargs}[path_arg]
            )
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return lambda: sorted(
            log_file.read_text().split("/corpus/")[-1] for log_file in log_dir.iterdir()
        )

    return spy


def test_subfolder_filter_opens_only_matching_files_once(spark, tmp_path, calls):
    get_sized_paths = calls(folders, "_size_of", 1)
    get_opened_paths = calls(folders, "_content_of", 1)
    (tmp_path / "corpus").mkdir()
    corpus_df = folders.scan_corpus(spark, str(tmp_path / "corpus"))
    write_files(tmp_path / "corpus", INCLUDED_FILES | EXCLUDED_FILES)
    rows = corpus_df.filter("path LIKE 'a/%' AND status = 'ok'").collect()
    assert {row.path: row.text.encode() for row in rows} == INCLUDED_FILES
    assert get_sized_paths() == get_opened_paths() == sorted(INCLUDED_FILES)


def test_line_scan_pushes_path_filter_down_to_file_splits(
    spark, tmp_path, calls, configured
):
    get_opened_paths = calls(text_files, "_lines_of_split", "path")
    with configured({"spark.sql.files.maxPartitionBytes": "30b"}):
        lines_df = text_files.scan_lines(
            spark, write_files(tmp_path / "corpus", INCLUDED_FILES | EXCLUDED_FILES)
        )
    rows = lines_df.filter(col("path").startswith("a/")).collect()
    assert sorted(row.line_no for row in rows) == [1, 1, 2, 2, 3, 4, 5]
    assert get_opened_paths() == ["a/.hidden", *["a/_b/c"] * 4]


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    files_df = folders.list_files(
        spark, write_files(tmp_path, INCLUDED_FILES | EXCLUDED_FILES)
    )
    a_df, b_df = (
        files_df.filter(col("path").startswith(prefix)) for prefix in ("a/", "b/")
    )
    assert [a_df.count(), files_df.count(), a_df.union(b_df).count()] == [3, 5, 4]


def test_flat_folder_listing_is_paginated_and_size_lookups_are_distributed(
    spark, tmp_path
):
    folder = write_files(tmp_path, {str(i): b"x" for i in range(2_500)})
    reader = listing.FolderPaths({"path": f"file:{folder}", "splits": "4"}).reader(None)
    (split,) = reader.partitions()
    assert [len(page) for page in reader.read(split)] == [1024, 1024, 452]
    sizes_df = (
        folders.list_files(spark, folder).groupBy(spark_partition_id()).sum("n_bytes")
    )
    bytes_per_task = [size for _, size in sizes_df.collect()]
    assert sum(bytes_per_task) == 2_500 and max(bytes_per_task) < 500


def test_walks_cover_tree_when_planning_stops_early(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_DIRECTORIES_PLANNED", 4)
    monkeypatch.setattr(listing, "_NAMES_PER_PAGE", 10)
    paths = [
        "top",
        "deep/1/2/3/4/f",
        "deep/1/f",
        *(f"many/{i}/f" for i in range(30)),
        "many/f",
    ]
    local_fs = fs.LocalFileSystem()
    root = write_files(tmp_path, dict.fromkeys(paths, b""))
    walk_paths = [
        list(listing.iter_walk_paths(local_fs, root, walk))
        for walk in listing.plan_walks(local_fs, root)
    ]
    assert (
        sorted(sum(walk_paths, [])) == sorted(paths) and max(map(len, walk_paths)) < 10
    )


def test_large_remote_folder_listing_is_paginated_via_hadoop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_NAMES_PER_PAGE", 3)
    monkeypatch.setattr(listing, "_NAMES_PER_STORED_PAGE", 4)
    contents = INCLUDED_FILES | EXCLUDED_FILES | {"c d%20": b"12", "数据": b""}
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.paged.link./top",
        f"file://{write_files(tmp_path, contents)}",
    )
    files_df = folders.list_files(spark, "viewfs://paged/top")
    assert sorted(files_df.collect()) == sorted(
        (path, len(data)) for path, data in contents.items()
    )


def mount_hadoop_folder(spark, folder):
    """Mount a local folder and return a ViewFS URI that only the Hadoop client can open."""
    mount_table = uuid.uuid4().hex
    mount_key = f"fs.viewfs.mounttable.t{mount_table}.link./top"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{folder}")
    return f"viewfs://t{mount_table}/top"


def test_large_remote_subdirectory_listings_are_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_NAMES_PER_PAGE", 4)
    monkeypatch.setattr(listing, "_DIRECTORIES_PROBED", 3)
    paths = [f"news/{month}/{number}" for month in range(4) for number in range(6)]
    folder = mount_hadoop_folder(
        spark, write_files(tmp_path, dict.fromkeys(paths, b"x"))
    )
    assert sorted(folders.list_files(spark, folder).collect()) == [
        (path, 1) for path in paths
    ]


def test_remote_tree_of_small_directories_is_listed_on_executors(
    spark, tmp_path, monkeypatch, calls
):
    contents = {
        f"{source}/{path}": data
        for source in range(9)
        for path, data in INCLUDED_FILES.items()
    }
    root = write_files(tmp_path / "corpus", contents | {"top": b"1"})
    monkeypatch.setattr(listing, "_DIRECTORIES_PROBED", 3)
    monkeypatch.setattr(listing, "_DIRECTORIES_PLANNED", 4)
    monkeypatch.setattr(
        listing, "open_location", lambda _: (fs.LocalFileSystem(), root)
    )
    get_listed_dirs = calls(listing, "_sized_paths", 2)
    rows = sorted(folders.list_files(spark, mount_hadoop_folder(spark, root)).collect())
    assert rows == [
        *sorted((path, len(data)) for path, data in contents.items()),
        ("top", 1),
    ]
    # Two of the 27 subdirectories were already probed. Tasks list each of the rest exactly once.
    assert len(set(get_listed_dirs())) == len(get_listed_dirs()) == 25


def test_empty_remote_folder_lists_no_files(spark, tmp_path):
    assert (
        folders.list_files(spark, mount_hadoop_folder(spark, tmp_path)).collect() == []
    )


@pytest.mark.parametrize(
    "patterns",
    [["*"], ["a/**"], ["**/?"], ["*/.a/*", "数*/**/a"], ["a+(b/**/*b"], ["?/?"]],
)
def test_glob_patterns_match_pathlib_and_prune_only_unneeded_directories(
    spark, patterns
):
    names = ["a", ".a", "a+(b", "数 据", "\U00020000"]
    path_filter = PathPatterns(patterns)
    paths = [
        "/".join(parts)
        for depth in range(1, 5)
        for parts in product(names, repeat=depth)
    ]
    expected = [
        path for path in paths if any(map(PurePosixPath(path).full_match, patterns))
    ]
    matched_df = path_filter.choose(
        create_local_dataframe(spark, zip(paths), "path string")
    )
    assert sorted(row.path for row in matched_df.collect()) == sorted(expected)
    parents = {
        f"{parent}/" for path in expected for parent in PurePosixPath(path).parents[:-1]
    }
    assert all(map(path_filter.may_hold, parents))
    assert all(
        path_filter.may_hold(f"{name}/") == (f"{name}/" in parents) for name in names
    )


@pytest.mark.parametrize("pattern", ["", "/a", "a/", "../a"])
def test_unmatchable_pattern_is_rejected(pattern):
    with pytest.raises(ValueError, match="relative"):
        PathPatterns([pattern])


@pytest.mark.parametrize("planned", [0, 2, 100])
def test_non_matching_directories_are_pruned(tmp_path, monkeypatch, calls, planned):
    monkeypatch.setattr(listing, "_DIRECTORIES_PLANNED", planned)
    paths = [
        f"{source}/{month}/f" for source in ("a1", "a2", "b") for month in ("01", "02")
    ]
    local_fs = fs.LocalFileSystem()
    root = write_files(tmp_path / "corpus", dict.fromkeys(paths, b""))
    get_listed_dirs = calls(listing, "_entries", 1)
    path_filter = PathPatterns(["a?/02/**"])
    walks = listing.plan_walks(local_fs, root, path_filter)
    actual = [
        path
        for walk in walks
        for path in listing.iter_walk_paths(local_fs, root, walk, path_filter)
    ]
    assert sorted(actual) == ["a1/02/f", "a2/02/f"]
    assert set(get_listed_dirs()) == {"", "a1/", "a1/02/", "a2/", "a2/02/"}


def test_include_patterns_apply_to_local_remote_and_inventory_listings(spark, tmp_path):
    root = write_files(tmp_path, INCLUDED_FILES | EXCLUDED_FILES)
    inventory_df = create_local_dataframe(
        spark, zip(INCLUDED_FILES | EXCLUDED_FILES), "path string"
    )
    for path, listing_df in (
        (root, None),
        (mount_hadoop_folder(spark, root), None),
        (root, inventory_df),
    ):
        files_df = folders.list_files(
            spark, Folder(path, listing=listing_df, include=["a/**"])
        )
        assert dict(files_df.collect()) == {
            path: len(data) for path, data in INCLUDED_FILES.items()
        }
    assert text_files.read_lines(spark, Folder(root, include=["a?"])).collect() == [
        ("ab", 1, "x")
    ]


def test_mirror_sync_reads_only_changed_files_and_preserves_ids(spark, tmp_path, calls):
    folder = tmp_path / "corpus"
    mirror = FolderMirror(spark, f"{tmp_path}/mirror")
    root = write_files(
        folder, {"edited": b"old", "gone": b"g", "same": b"", "touched": b"t"}
    )
    assert {row.change for row in mirror.sync(root).collect()} == {"added"}
    get_opened_paths = calls(folders, "_content_of", 1)
    (folder / "gone").unlink()
    write_files(folder, {"edited": b"new", "a/.fresh": b"f"})
    os.utime(folder / "touched", (1, 1))
    assert sorted(mirror.sync(root).collect()) == [
        (0, "edited", "revised", "UTF-8", "new"),
        (1, "gone", "removed", None, None),
        (4, "a/.fresh", "added", "UTF-8", "f"),
    ]
    reopened = FolderMirror(spark, f"{tmp_path}/mirror")
    assert not reopened.sync(root).collect() and get_opened_paths() == [
        "a/.fresh",
        "edited",
        "touched",
    ]
    current_files = reopened.files().select("doc_id", "text", "sync").collect()
    assert sorted(current_files) == [
        (0, "new", 2),
        (2, "", 1),
        (3, "t", 1),
        (4, "f", 2),
    ]
    write_files(folder, {"gone": b"g"})
    assert reopened.sync(root).collect() == [(1, "gone", "added", "UTF-8", "g")]


def test_mirror_syncs_folder_subset_using_inventory_and_charsets(spark, tmp_path):
    root = write_files(
        tmp_path / "corpus", {"a/x": "数据".encode("GB18030"), "b/y": b"y"}
    )
    mirror = FolderMirror(spark, f"{tmp_path}/mirror")
    with pytest.raises(FileNotFoundError):
        mirror.files()
    rows = [("a/x", 4, "tag"), ("a/x", 4, "tag"), ("b/y", 1, "tag")]
    inventory_df = create_local_dataframe(
        spark, rows, "path string, n_bytes int, stamp string"
    )
    mirror.sync(Folder(root, listing=inventory_df))
    changes_df = mirror.sync(Folder(root, ["UTF-8", "GB18030"], inventory_df, ["a/*"]))
    assert changes_df.collect() == [(0, "a/x", "revised", "GB18030", "数据")]
    assert sorted(row.text for row in mirror.files().collect()) == ["y", "数据"]
