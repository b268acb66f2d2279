"""Write and read WARC archives, and deduplicate their payloads using revisit records.

A set of archives is a DataFrame with one full file path per row in the ``archive`` column. Only
record headers are shuffled; payloads are streamed directly from input file to output file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.llm.task_files import repartition_files, batch_by_file_size, write_file
from topicloom.llm.texts import Texts
from topicloom.llm.warc_records import Record, iter_records, sha1_base32
from topicloom.operators.joins import salted_join
from topicloom.runtime.batches import bounded_batches
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Response records require a target URI, so null URLs use this placeholder.
_PLACEHOLDER_URL = "about:invalid"
_HEADER_SCHEMA = (
    "archive string, number int, record_type string, record_id string, page_id bigint, url string,"
    " date string, payload_digest string, payload_bytes bigint"
)
_HEADER_BYTES = 1 << 10
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Publish ``pages(page_id, url, html)`` as WARC files and return their paths.

    Each row becomes a response record whose payload is the UTF-8 HTML, or empty if that is null.
    The id is stored in the ``Page-ID`` header and may be null or duplicated. Control characters in
    URLs are percent-encoded. Other columns are ignored, and empty input produces no archives.
    ``compression_level`` is the gzip level, and ``file_bytes`` is the target uncompressed file size.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_responses(
        batches: Iterable[pa.RecordBatch], output_dir: str
    ) -> Iterator[Record]:
        rows = chain.from_iterable(
            zip(
                batch["page_id"].to_pylist(),
                batch["url"].to_pylist(),
                Texts.of(batch["html"]),
            )
            for batch in bounded_batches(batches, "html", _BATCH_BYTES)
        )
        for index, (page_id, url, payload) in enumerate(rows):
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": _record_id(
                    output_dir, date, TaskContext.get().partitionId(), index
                ),
                "WARC-Date": date,
                "WARC-Target-URI": _PLACEHOLDER_URL if url is None else url,
                "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            yield Record([], b"").updated(
                fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
            )

    def build_files(
        batches: Iterable[pa.RecordBatch], output_dir: str
    ) -> Iterator[Iterable[Record]]:
        return (
            chunk
            for _, chunk in batch_by_file_size(
                build_responses(batches, output_dir), _estimate_record_size, file_bytes
            )
        )

    url = make_valid_utf8("url").alias("url")
    return _publish(
        pages.select(col("page_id").cast("bigint"), url, "html"),
        build_files,
        path,
        compression_level,
    )


def list_published_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the archive paths of the latest version published at ``path``."""
    version = VersionedFolder(spark, path).current()
    path_prefix = lit(f"{version.path}/archives/")
    return version.table("files").select(concat(path_prefix, "name").alias("archive"))


def deduplicate_archives(
    archives: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Publish a copy of ``archives`` deduplicated by payload and return the new archive paths.

    Among responses sharing a payload of at least ``min_payload_bytes``, the original is retained
    (see :func:`resolve_revisits`) and the duplicates become revisit records. Both new and existing
    revisits reference the original. Ids, lengths and digests are regenerated for responses and
    revisits. Revisits with no matching response, and other record types, are copied unchanged.
    """
    archives = materialize(
        archives.select("archive").where("archive IS NOT NULL").distinct()
    )
    is_original = expr("archive = original.archive AND number = original.number")
    is_small_response = expr("record_type = 'response'") & (
        col("payload_bytes") < min_payload_bytes
    )
    revisits_df = (
        resolve_revisits(read_records(archives))
        .where(~is_original & ~is_small_response)
        .groupBy("archive")
        .agg(collect_list(struct("number", "original")).alias("revisits"))
    )

    def build_files(
        batches: Iterable[pa.RecordBatch], output_dir: str
    ) -> Iterator[Iterable[Record]]:
        for batch in batches:
            for archive, revisits in zip(
                batch["archive"].to_pylist(), batch["revisits"]
            ):
                originals = {
                    row["number"]: row["original"] for row in revisits.as_py() or []
                }
                yield _rewrite_records(archive, originals, output_dir)

    rewrite_plan_df = repartition_files(
        archives.join(revisits_df, "archive", "left"), archives.count()
    )
    return _publish(rewrite_plan_df, build_files, path, compression_level)


def read_records(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per record with its ``archive``, position (``number``) and main headers.

    For responses, ``payload_digest`` and ``payload_bytes`` are computed from the actual payload,
    and ``with_payload`` adds it as the ``payload`` column. Other record types report only the
    digest declared in their header.
    """
    schema = StructType.fromDDL(_HEADER_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            records = enumerate(iter_records(archive))
            for _, chunk in batch_by_file_size(
                records, lambda pair: _estimate_record_size(pair[1]), _BATCH_BYTES
            ):
                rows = [
                    _record_to_row(record, archive, index) for index, record in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_files(archives.select("archive"), archives.count()).mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join headers from :func:`read_records` to their ``original`` response on payload digest.

    The original is the first response ordered by ``page_id`` (nulls last), ``date``, ``archive``
    and ``number``. Revisits also inherit its ``payload_bytes``. ``original`` is null if no response
    matches the digest, or if the record is neither a response nor a revisit.
    """
    headers_df = materialize(records.select(*StructType.fromDDL(_HEADER_SCHEMA).names))
    position_cols = ["archive", "number"]
    original_cols = [
        "page_id",
        "date",
        *position_cols,
        "record_id",
        "url",
        "payload_bytes",
    ]
    originals_df = (
        headers_df.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(
            F.min(struct(isnull("page_id").alias("no_id"), *original_cols)).alias(
                "original"
            )
        )
    )
    original = when(col("record_type").isin("response", "revisit"), col("original"))
    return salted_join(
        headers_df, originals_df, "payload_digest", "left", spread_by=position_cols
    ).withColumns(
        {
            "payload_bytes": original["payload_bytes"],
            "original": original.dropFields("no_id"),
        }
    )


def _publish(
    df: DataFrame,
    build_files: Callable[[Iterable[pa.RecordBatch], str], Iterable[Iterable[Record]]],
    path: str,
    compression_level: int,
) -> DataFrame:
    """Write each partition as WARC files and publish them with a file manifest."""
    with VersionedFolder(df.sparkSession, path).publish() as version:
        output_dir = f"{version.path}/archives"

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, records in enumerate(build_files(batches, output_dir)):
                gzip_members = (
                    record.to_member(compression_level) for record in records
                )
                yield pa.record_batch(
                    {"name": [write_file(output_dir, index, ".warc.gz", gzip_members)]}
                )

        version.write_table(df.mapInArrow(write_partition, "name string"), "files")
    return list_published_archives(df.sparkSession, path)


def _rewrite_records(
    archive: str, originals: dict[int, dict], output_dir: str
) -> Iterator[Record]:
    for index, record in enumerate(iter_records(archive)):
        header = record.header()
        original = originals.get(index)
        updates = {"WARC-Record-ID": _record_id(output_dir, archive, index)}
        if original:
            http_header, payload = record.split_block()
            if header["warc-type"] == "response":
                updates["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(
                    output_dir, original["archive"], original["number"]
                ),
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
            yield record.updated(updates | revisit_fields, http_header)
        elif header.get("warc-type") == "response":
            yield record.updated(updates, record.block)
        else:
            yield record


def _record_to_row(record: Record, archive: str, index: int) -> dict:
    header = record.header()
    url = header.get("warc-target-uri")
    page_id = header.get("page-id")
    row = {
        "archive": archive,
        "number": index,
        "record_type": header.get("warc-type"),
        "record_id": header.get("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "date": header.get("warc-date"),
        "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }
    if row["record_type"] == "response":
        _, payload = record.split_block()
        row.update(
            payload=payload,
            payload_bytes=len(payload),
            payload_digest=sha1_base32(payload),
        )
    return row


def _record_id(*location: object) -> str:
    """Derive a deterministic id from a record's location so that other tasks can reference it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(location)).urn}>"


def _estimate_record_size(record: Record) -> int:
    return _HEADER_BYTES + len(record.block)
