"""Incrementally sync a folder to a corpus table, reading only the files that have changed.

A sync lists the folder and compares each file's stamp (by default its size and modification time)
with the stored one. A file is read only if its stamp changed, and its text is written only if its
content digest changed too. Stamps and texts are separate tables in one store, so change detection
shuffles no text, and an interrupted sync leaves both tables unchanged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from topicloom.operators.ordering import add_global_row_number
from topicloom.runtime.storage import materialize, materialize_columns
from topicloom.sources.charsets import decode_files
from topicloom.sources.folders import Folder, stat_files
from topicloom.sources.upserts import KeyedTable, UpsertStore

ADDED = "added"
REVISED = "revised"
REMOVED = "removed"

# A removed file is kept as a tombstone row with a null digest and size, which preserves its id.
_STAMPS_SCHEMA = "path string, sync int, doc_id bigint, stamp string, digest string"
_TEXTS_SCHEMA = (
    "path string, sync int, doc_id bigint, n_bytes bigint, charset string, text string"
)


class FolderMirror:
    """The decoded files of one folder, stored at ``path``. Concurrent syncs are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        schemas = {"stamps": _STAMPS_SCHEMA, "texts": _TEXTS_SCHEMA}
        tables = {
            name: KeyedTable(schema, ["path"], _get_latest_per_path)
            for name, schema in schemas.items()
        }
        self._store = UpsertStore(spark, path, tables)

    def sync(self, folder: Folder | str) -> DataFrame:
        """Sync the folder and return the changes as ``(doc_id, path, change, charset, text)``.

        New files get sequential ids in path order. A path keeps its id permanently, even if the
        file is removed and re-added. Files outside the folder's ``include`` patterns are left
        unchanged, so a large folder can be synced one subset at a time. Changing the configured
        charsets causes the files to be decoded again.
        """
        folder = Folder.of(folder)
        last_load = self._store.last_load()
        sync_number = last_load.get("sync", 0) + 1
        next_id = last_load.get("next_id", 0)
        candidates = self._with_other_stamps(folder)
        new_files = add_global_row_number(
            candidates.filter("doc_id IS NULL"), ["path"], "doc_id", next_id
        )
        with_ids = candidates.filter("doc_id IS NOT NULL").unionByName(new_files)
        contents = self._read(
            folder, candidates.filter("stamp IS NOT NULL").select("path", "n_bytes")
        )
        files = materialize_columns(
            with_ids.join(contents, "path", "left").withColumn("sync", lit(sync_number))
        )
        changed_files = files.filter("NOT digest <=> known_digest")
        changes = {"stamps": files, "texts": changed_files}
        self._store.upsert(
            changes, sync=sync_number, next_id=next_id + new_files.count()
        )
        change_type = when(isnull("digest"), REMOVED).when(
            isnull("known_digest"), ADDED
        )
        change_type = change_type.otherwise(REVISED).alias("change")
        return changed_files.select("doc_id", "path", change_type, "charset", "text")

    def files(self) -> DataFrame:
        """Return the current files as ``(doc_id, path, n_bytes, charset, text, sync)``.

        ``sync`` is the 1-based number of the sync that last changed the row. ``charset`` and
        ``text`` are null for a file that none of the charsets can decode.
        """
        if not self._store.last_load():
            raise FileNotFoundError(f"no folder has been synced to {self._path}")
        active_files = self._store.read("texts").filter("n_bytes IS NOT NULL")
        return active_files.select(
            "doc_id", "path", "n_bytes", "charset", "text", "sync"
        )

    def _with_other_stamps(self, folder: Folder) -> DataFrame:
        """Return the files whose stamp is new, changed or missing, with their stored metadata."""
        stamp = concat_ws(" ", "n_bytes", "stamp", *map(lit, folder.charsets))
        listing = stat_files(self._spark, folder).withColumn("stamp", stamp)
        stored = folder.patterns.choose(self._store.read("stamps")).selectExpr(
            "path", "doc_id", "stamp AS known_stamp", "digest AS known_digest"
        )
        return materialize(
            listing.join(stored, "path", "full").filter("NOT stamp <=> known_stamp")
        )

    def _read(self, folder: Folder, listing: DataFrame) -> DataFrame:
        decoded = decode_files(self._spark, replace(folder, listing=listing))
        content = coalesce(
            "content", concat("charset", lit(" "), "text").cast("binary")
        )
        return decoded.select(
            "path", "charset", "text", sha2(content, 256).alias("digest")
        )


def _get_latest_per_path(rows: DataFrame) -> DataFrame:
    latest = max_by(struct(*rows.drop("path").columns), "sync")
    return rows.groupBy("path").agg(latest.alias("newest")).select("path", "newest.*")
