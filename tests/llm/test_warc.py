import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest

from tests.llm.samples import (
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
)
from topicloom.llm import queries, warc
from topicloom.llm.warc_records import iter_records

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def members(archives_df):
    """Yield each gzip member's WARC headers and content block without using the library reader."""
    for row in archives_df.collect():
        remaining = Path(row.archive.removeprefix("file:")).read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            yield dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())), block[
                :-4
            ]
            remaining = decompressor.unused_data


def test_revisits_reference_smallest_page_id_per_payload(spark, sample_dir, tmp_path):
    # The synthetic URL and payload below mimic WARC syntax.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n中😀"
    rows = [
        *read_parquet_rows(sample_dir, "pages", "page_id", "url", "html"),
        *(
            (page_id, "http://a.test/\r\nPage-ID: 7", warc_like_payload)
            for page_id in range(400, 100, -1)
        ),
        (500, None, None),
        (499, "", ""),
        (None, "http://a.test", "shared"),
        *[(600, "http://a.test", "shared")] * 2,
        (-(1 << 62), "http://b.test", make_random_text(0, 300_000)),
    ]
    make_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected, page_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert_same_rows(queries.archive_revisits(spark, str(tmp_path)).collect(), expected)


def test_merged_crawls_are_valid_archives_with_updated_references(spark, tmp_path):
    def write_crawl(name, page_ids):
        rows = [
            (n, f"http://a.test/{n}", f"page number {n % 3}" if n % 5 else "tiny")
            for n in page_ids
        ]
        return warc.write_archives(
            table(spark, rows, PAGES_SCHEMA), f"{tmp_path}/{name}", file_bytes=3_000
        )

    earlier_df = warc.deduplicate_archives(
        write_crawl("first", range(20, 40)), f"{tmp_path}/earlier", 5
    )
    combined_df = earlier_df.union(write_crawl("second", range(20)))
    merged_df = warc.deduplicate_archives(
        combined_df, f"{tmp_path}/merged", min_payload_bytes=5
    )

    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in members(merged_df)
    }
    assert len(records) == 40
    assert records.keys().isdisjoint(
        headers["WARC-Record-ID"] for headers, _ in members(combined_df)
    )
    for headers, block in records.values():
        assert headers["Content-Length"] == str(len(block))
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        if headers["WARC-Type"] == "revisit":
            original_headers, original_block = records[headers["WARC-Refers-To"]]
            assert original_headers["WARC-Type"] == "response" and block.endswith(
                b"\r\n\r\n"
            )
            assert (
                headers["WARC-Refers-To-Target-URI"]
                == original_headers["WARC-Target-URI"]
            )
            assert (
                headers["WARC-Payload-Digest"]
                == f"sha1:{digest(original_block.removeprefix(block))}"
            )
    responses_df = warc.read_records(merged_df, with_payload=True).filter(
        "record_type = 'response'"
    )
    expected = {n: f"page number {n % 3}" for n in (1, 2, 3)} | dict.fromkeys(
        range(0, 40, 5), "tiny"
    )
    assert {
        row.page_id: row.payload.decode() for row in responses_df.collect()
    } == expected


def test_files_from_failed_attempts_are_not_listed(spark, tmp_path):
    (row,) = warc.write_archives(
        table(spark, [(1, "u", "x")], PAGES_SCHEMA), str(tmp_path)
    ).collect()
    archive_path = Path(row.archive.removeprefix("file:"))
    archive_path.with_name("part-00000000-000000-stray.warc.gz").write_bytes(
        archive_path.read_bytes()
    )
    assert warc.list_published_archives(spark, str(tmp_path)).collect() == [row]


def test_empty_input_produces_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_revisits(spark, str(tmp_path)).collect() == []


def test_reads_third_party_records_and_rejects_truncated_records(tmp_path):
    record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    first, second = iter_records(f"file:{tmp_path}/plain.warc")
    assert first == second and first.header()["note"] == "a b" and first.block == b"hi"
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-5]))
    with pytest.raises(ValueError, match="stated length"):
        list(iter_records(f"file:{tmp_path}/cut.warc.gz"))
