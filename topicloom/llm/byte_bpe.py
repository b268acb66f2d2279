"""Byte-level BPE encoding and decoding of a corpus using a merge ranks file.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, readable with
``numpy.frombuffer``. Rows are processed independently, so row ids, duplicates and other columns do
not affect the result. Output columns overwrite existing columns of the same name, and empty input
produces empty output.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.columns import with_text_columns
from topicloom.llm.pretokens import ID_TYPE, CachedEncoder, group_ids_by_piece
from topicloom.llm.ragged import slice_by_budget
from topicloom.llm.rank_queue import BpeMerger
from topicloom.llm.texts import Texts
from topicloom.llm.unicode_classes import pinned_split_pattern
from topicloom.runtime.batches import Columns

_QUEUE_BATCH_BYTES = 32 << 10


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with one base64-encoded token and its rank (also its id) per line."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode each ``text`` in full, adding ``ids`` and ``n_tokens`` columns.

    Null or empty text produces no tokens. Each match of the split pattern is merged independently.
    There are no special tokens.
    """
    codec = _BpeCodec(documents.sparkSession, ranks)

    def encode_batch(texts: Texts) -> Columns:
        return _id_columns(codec.encode(texts))

    return with_text_columns(documents, encode_batch, "n_tokens bigint, ids binary")


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids give no bytes; unknown ids raise."""
    codec = _BpeCodec(df.sparkSession, ranks)

    def decode_batch(ids: Texts) -> Columns:
        return {"decoded": codec.decode(ids).to_arrow()}

    return with_text_columns(df, decode_batch, "decoded binary", source="ids")


def encode_and_decode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass."""
    codec = _BpeCodec(documents.sparkSession, ranks)

    def round_trip_batch(texts: Texts) -> Columns:
        ids = codec.encode(texts)
        return {**_id_columns(ids), "decoded": codec.decode(ids).to_arrow()}

    return with_text_columns(
        documents, round_trip_batch, "n_tokens bigint, ids binary, decoded binary"
    )


def _id_columns(ids: Texts) -> Columns:
    return {"n_tokens": np.diff(ids.offsets) // ID_TYPE.itemsize, "ids": ids.to_arrow()}


class _BpeCodec:
    """BPE codec backed by a broadcast vocabulary. Each task builds its lookup tables lazily."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("every single byte needs a rank")
        if len(set(ranks.values())) < len(ranks):
            raise ValueError("two tokens have the same rank")
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pattern = pinned_split_pattern()
        self.encode = CachedEncoder(self._encode_pieces)

    def decode(self, packed_ids: Texts) -> Texts:
        tokens = self._tokens.take(np.frombuffer(packed_ids.data, ID_TYPE))
        if tokens.null_count or (packed_ids.offsets % ID_TYPE.itemsize).any():
            raise ValueError("the ids are not whole or not all in the vocabulary")
        decoded = Texts.of(tokens)
        return Texts(
            decoded.data, decoded.offsets[packed_ids.offsets // ID_TYPE.itemsize]
        )

    def _encode_pieces(self, pieces: Texts) -> Texts:
        split = regex.compile(self._pattern).findall

        def pretokenize(piece: bytes) -> list[bytes]:
            if piece.removeprefix(b" ").isalpha():
                return [piece]
            matches = split(piece.decode(errors="surrogateescape"))
            return [match.encode(errors="surrogateescape") for match in matches]

        piece_iter = iter(pieces)
        merged = [(np.empty(0, np.int32),) * 2]
        for batch in slice_by_budget(np.diff(pieces.offsets), _QUEUE_BATCH_BYTES):
            batch_pieces = islice(piece_iter, batch.stop - batch.start)
            pretokens = Texts.joining(
                list(chain.from_iterable(map(pretokenize, batch_pieces)))
            )
            ids, starts = self._merger.merge(pretokens.data, pretokens.offsets)
            starts += pieces.offsets[batch.start]
            merged.append((ids, starts))
        return group_ids_by_piece(*map(np.concatenate, zip(*merged)), pieces)

    @cached_property
    def _merger(self) -> BpeMerger:
        return BpeMerger(self._ranks.value)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
