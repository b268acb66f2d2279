"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so that most fit in one byte, and are
then encoded with Stream VByte. A published folder contains the tables ``ranks(rank, id, n)`` and
``files(name, start, n_tokens)``, with the binary files under ``shards``. All integers are
little-endian, and each file has this layout:

    8 bytes          magic bytes ``SVBTOK01``
    8 bytes          number of documents
    17 bytes each    per document: ``doc_id`` (8), ``n_tokens`` (8), 1 if the id is null (1)
    control bytes    for all documents, each padded with rank 0 to a multiple of four tokens
    data bytes       for all documents
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from topicloom.llm import stream_vbyte
from topicloom.llm.pretokens import (
    ID_TYPE,
    NON_WHITESPACE_BYTES,
    CachedEncoder,
    group_ids_by_piece,
)
from topicloom.llm.ragged import concat_ranges, slice_by_budget
from topicloom.llm.task_files import (
    repartition_files,
    batch_by_file_size,
    open_file,
    write_file,
)
from topicloom.llm.texts import Texts
from topicloom.runtime.batches import (
    Columns,
    bounded_batches,
    derive_columns,
    lengths_to_offsets,
)
from topicloom.runtime.storage import materialize_columns
from topicloom.runtime.versions import VersionedFolder

_MAGIC_BYTES = b"SVBTOK01"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 18
_TOKENS_PER_TASK = (1 << 20, 1 << 28)
_BYTES_PER_CALL = 4 << 10
_PIECES_PER_STRING = 32


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int = 0,
    file_bytes: int = 32 << 20,
) -> None:
    """Tokenize ``documents(doc_id, text)`` in full, append ``end_id`` to each, and publish files.

    ``tokenizer_path`` is a local ``tokenizers`` definition file. The tokenizer adds no special
    tokens and treats any in the input as ordinary text. Null or empty texts encode to ``end_id``
    alone. Every row is a document: null ids sort last, and duplicate ids are ordered by text hash.
    Other columns are ignored, and empty input produces no files.
    """
    spark = documents.sparkSession
    encoder = _LibraryEncoder(spark, tokenizer_path)
    vocab_size = max(encoder.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        packed = encoder.encode(Texts.of(batch["text"]))
        bounds = packed.offsets // ID_TYPE.itemsize
        ids = np.insert(
            np.frombuffer(packed.data, ID_TYPE).astype(id_dtype), bounds[1:], end_id
        )
        counts = np.diff(bounds) + 1
        serialized = Texts(
            ids.tobytes(), lengths_to_offsets(counts) * id_dtype.itemsize
        )
        return {"n_tokens": counts, "ids": serialized.to_arrow()}

    rows = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        monotonically_increasing_id().alias("row"),
        make_valid_utf8("text").alias("text"),
    )
    schema = "n_tokens bigint, ids binary"
    encoded = derive_columns(
        rows,
        tokenize_batch,
        schema,
        dropped=["text"],
        sized_by="text",
        budget=_TEXT_BYTES_PER_BATCH,
    )
    tokens = materialize_columns(encoded)
    ranks = _rank_ids(tokens, id_dtype, vocab_size)
    n_tokens = int(ranks["n"].to_numpy().sum())
    n_partitions = _choose_sort_partitions(spark, n_tokens)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "row"]
    compressed = _compress_tokens(tokens, id_dtype, ranks).repartitionByRange(
        n_partitions, *sort_keys
    )
    with VersionedFolder(spark, path).publish(
        end_id=end_id, n_tokens=n_tokens
    ) as version:
        files = _write(
            compressed.sortWithinPartitions(*sort_keys),
            f"{version.path}/shards",
            file_bytes,
        )
        # An unpartitioned window is fine here: there is one small row per file, not per document.
        start = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
        version.write_table(
            files.select("name", start.alias("start"), "n_tokens"), "files"
        )
        version.write_table(spark.createDataFrame(ranks), "ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document published at ``path``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds the original token ids
    as little-endian unsigned 32-bit integers.
    """
    version = VersionedFolder(spark, path).current()
    ranks = version.table("ranks").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(ranks["id"].to_numpy().astype(ID_TYPE))
    folder = f"{version.path}/shards"
    files = version.table("files")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{file['name']}") as stream:
                content = stream.read()
            yield from _decode_file(content, file["start"], rank_to_id.value)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return repartition_files(files, files.count()).mapInArrow(read_partition, schema)


class _LibraryEncoder:
    """Broadcast tokenizer that caches encodings per word if it splits as ``pretokens`` expects."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        is_cacheable = _is_plain_byte_level(json.loads(definition))
        self.encode = (
            CachedEncoder(self._encode_pieces) if is_cacheable else self._encode_texts
        )

    def _encode_texts(self, texts: Texts) -> Texts:
        strings = [text.decode() for text in texts]
        packed = []
        for chunk in slice_by_budget(np.diff(texts.offsets), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[chunk], add_special_tokens=False
            )
            packed += [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
        return Texts.joining(packed)

    def _encode_pieces(self, pieces: Texts) -> Texts:
        """Encode pieces, concatenating them where possible for speed.

        A space followed by a word can be appended to any piece without changing the tokenization.
        """
        data = np.frombuffer(pieces.data + b" ", np.uint8)
        starts = pieces.offsets[:-1]
        is_non_whitespace = np.frombuffer(NON_WHITESPACE_BYTES, np.bool_)
        can_append = (data[starts] == ord(" ")) & is_non_whitespace[data[starts + 1]]
        can_append[::_PIECES_PER_STRING] = False
        concatenated = Texts(
            pieces.data, np.append(starts[~can_append], len(pieces.data))
        )
        ids = np.frombuffer(self._encode_texts(concatenated).data, ID_TYPE)
        return group_ids_by_piece(
            ids, lengths_to_offsets(self._token_bytes[ids])[:-1], pieces
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        return np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(self.n_ids)]
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition["added_tokens"])
    )


def _rank_ids(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> pa.Table:
    """Return ``(rank, id, n)`` for the full vocabulary, by descending corpus frequency, then id."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in bounded_batches(batches, "ids", _BATCH_BYTES):
            ids = np.frombuffer(Texts.of(batch["ids"]).data, id_dtype)
            counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "id bigint, n bigint"
    )
    token_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    ids = np.argsort(-totals, kind="stable")
    return pa.table({"rank": np.arange(vocab_size), "id": ids, "n": totals[ids]})


def _choose_sort_partitions(spark: SparkSession, n_tokens: int) -> int:
    """Return the session's shuffle partition count, clamped to bound the tokens per partition."""
    upper, lower = (
        max(1, math.ceil(n_tokens / task_size)) for task_size in _TOKENS_PER_TASK
    )
    return min(upper, max(lower, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _compress_tokens(
    tokens: DataFrame, id_dtype: np.dtype, ranks: pa.Table
) -> DataFrame:
    """Compress each document's ids to ``control`` and ``data`` bytes, leaving less data to sort."""
    rank_lookup = np.argsort(ranks["id"].to_numpy()).astype(ID_TYPE)
    id_to_rank = tokens.sparkSession.sparkContext.broadcast(rank_lookup)

    def compress(batch: pa.RecordBatch) -> Columns:
        offsets, is_token = _group_layout(batch["n_tokens"].to_numpy())
        values = np.zeros(len(is_token), ID_TYPE)
        values[is_token] = id_to_rank.value.take(
            np.frombuffer(Texts.of(batch["ids"]).data, id_dtype)
        )
        control, data = stream_vbyte.pack(values)
        return {
            "control": Texts(control.tobytes(), offsets).to_arrow(),
            "data": Texts(
                data.tobytes(), stream_vbyte.group_offsets(control)[offsets]
            ).to_arrow(),
        }

    schema = "control binary, data binary"
    budget = _TOKENS_PER_BATCH * id_dtype.itemsize
    return derive_columns(
        tokens, compress, schema, dropped=["ids"], sized_by="ids", budget=budget
    )


def _write(compressed: DataFrame, folder: str, file_bytes: int) -> DataFrame:
    """Write sorted documents to files and return each file's ``name`` and ``n_tokens``."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded = bounded_batches(batches, "data", min(file_bytes, _BATCH_BYTES))
        for file_index, group in batch_by_file_size(
            bounded, lambda batch: batch.nbytes, file_bytes
        ):
            rows = pa.Table.from_batches(list(group))
            metadata = np.empty(len(rows), _DOCUMENT_DTYPE)
            metadata["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
            metadata["n_tokens"] = rows["n_tokens"].to_numpy()
            metadata["no_id"] = rows["doc_id"].is_null().to_numpy()
            header = [_MAGIC_BYTES, len(rows).to_bytes(8, "little"), metadata.tobytes()]
            body = (
                Texts.of(chunk).data
                for chunk in rows["control"].chunks + rows["data"].chunks
            )
            name = write_file(folder, file_index, ".tokens", chain(header, body))
            yield pa.record_batch(
                {"name": [name], "n_tokens": [metadata["n_tokens"].sum()]}
            )

    return compressed.mapInArrow(write_partition, "name string, n_tokens bigint")


def _decode_file(
    content: bytes, start: int, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if not content.startswith(_MAGIC_BYTES):
        raise ValueError("not a token file")
    metadata = np.frombuffer(
        content, _DOCUMENT_DTYPE, int.from_bytes(content[8:16], "little"), 16
    )
    counts = metadata["n_tokens"].copy()
    body = np.frombuffer(content, np.uint8, offset=16 + metadata.nbytes)
    control, data = np.split(body, [_group_counts(counts).sum()])
    starts = start + lengths_to_offsets(counts)
    for chunk in slice_by_budget(counts, _TOKENS_PER_BATCH):
        offsets, is_token = _group_layout(counts[chunk])
        chunk_control, control = np.split(control, [offsets[-1]])
        chunk_data, data = np.split(
            data, [stream_vbyte.group_offsets(chunk_control)[-1]]
        )
        ids = rank_to_id.take(stream_vbyte.unpack(chunk_control, chunk_data)[is_token])
        packed = Texts(
            ids.tobytes(), lengths_to_offsets(counts[chunk]) * ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    metadata["doc_id"][chunk].copy(),
                    mask=metadata["no_id"][chunk].copy(),
                ),
                "start": starts[chunk],
                "n_tokens": counts[chunk],
                "ids": packed.to_arrow().cast(pa.binary()),
            }
        )


def _group_counts(counts: np.ndarray) -> np.ndarray:
    return -(-counts // stream_vbyte.GROUP_SIZE)


def _group_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document offsets, measured in groups, and a mask of the non-padding values."""
    offsets = lengths_to_offsets(_group_counts(counts))
    is_token = np.ones(offsets[-1] * stream_vbyte.GROUP_SIZE, np.bool_)
    padding = concat_ranges(
        offsets[:-1] * stream_vbyte.GROUP_SIZE + counts,
        -counts % stream_vbyte.GROUP_SIZE,
    )
    is_token[padding] = False
    return offsets, is_token
