"""Parse and serialize WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

from topicloom.llm.task_files import open_file

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header ``fields`` followed by a content ``block``."""

    fields: list[tuple[str, str]]
    block: bytes

    def header(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty if absent) and payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        match = _HTTP_HEADER_END.search(self.block)
        return (
            (self.block[: match.end()], self.block[match.end() :])
            if match
            else (self.block, b"")
        )

    def updated(self, updates: dict[str, object], block: bytes) -> Record:
        """Return a copy with a new block and updated fields. A value of None removes the field."""
        computed_fields = {
            "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Length": len(block),
        }
        updates = updates | computed_fields
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        new_fields = [
            (name, _escape_control_characters(value))
            for name, value in updates.items()
            if value is not None
        ]
        return Record(unchanged_fields + new_fields, block)

    def to_member(self, compression_level: int) -> bytes:
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in self.fields)]
        content = b"".join(
            ["\r\n".join(lines).encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )
        return zlib.compress(content, compression_level, wbits=zlib.MAX_WBITS | 16)


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def iter_records(path: str) -> Iterator[Record]:
    """Yield an archive's records, decompressing ``.gz`` files. Raise on malformed input."""
    with open_file(path) as file:
        uncompressed = (
            pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
        )
        stream = io.BufferedReader(uncompressed, 1 << 18)
        while version_line := stream.readline():
            if not version_line.startswith(b"WARC/"):
                raise ValueError(f"{path}: expected the start of a record")
            fields = _read_fields(stream)
            content_length = int(Record(fields, b"").header()["content-length"])
            block = stream.read(content_length)
            if len(block) < content_length or stream.read(4) != _BLANK_LINE:
                raise ValueError(f"{path}: a record does not have its stated length")
            yield Record(fields, block)


def _read_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip()))
    return fields


def _escape_control_characters(value: object) -> str:
    text = str(value)
    return (
        text
        if text.isprintable()
        else _CONTROL_CHARACTERS.sub(lambda m: quote(m[0]), text)
    )
