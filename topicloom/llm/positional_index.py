"""A positional inverted index of a corpus, stored as a table, with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text. This bounds posting
list size regardless of corpus size or term frequency. Building the index needs no shuffle, and a
search shuffles only the postings of its query terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from topicloom.llm.blocks import BroadcastFn, search_in_blocks
from topicloom.llm.postings import Postings
from topicloom.llm.ragged import (
    distinct,
    parent_indices,
    concat_ranges,
    slice_by_budget,
)
from topicloom.llm.texts import Texts
from topicloom.runtime.batches import (
    bounded_batches,
    batch_to_columns,
    list_lengths,
    list_values,
    build_list_array,
    lengths_to_offsets,
    output_schema,
    to_record_batch,
)
from topicloom.runtime.limits import broadcast_bytes
from topicloom.runtime.versions import read_current_table, publish_table

# A document is identified by its segment and its start position within that segment.
DOCUMENT_KEY = ["segment", "start"]

_NO_WORD = -1
_LOW_BITS_MASK = (1 << 32) - 1
_CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PositionalIndex:
    """Stores document and posting rows in one table so that a task commits both atomically."""

    table: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index every word of ``documents(doc_id, text)`` and publish the index at ``path``.

        Each row is a separate document, even if its id is null or duplicated. Null text has no
        words. Other columns are ignored, and empty input yields an empty index.
        """
        input_df = documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), "text"
        )
        added_ddl = (
            "segment bigint, start int, n_words bigint, term binary, gaps array<int>"
        )
        schema = output_schema(input_df.drop("text"), added_ddl)
        arrow_schema = to_arrow_schema(schema)

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                bounded_batches(batches, "text", segment_bytes), first_segment
            ):
                for columns in _build_segment_rows(batch):
                    n_rows = len(next(iter(columns.values())))
                    yield to_record_batch(
                        {"segment": np.full(n_rows, segment), **columns}, arrow_schema
                    )

        return cls(publish_table(input_df.mapInArrow(index_partition, schema), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(read_current_table(spark, path))

    @property
    def documents(self) -> DataFrame:
        document_rows = self.table.where("start IS NOT NULL")
        return document_rows.select(*DOCUMENT_KEY, "doc_id", "text_hash", "n_words")

    @property
    def postings(self) -> DataFrame:
        """The delta-encoded positions of each term in each segment."""
        return self.table.where("term IS NOT NULL").select("segment", "term", "gaps")

    def search(self, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
        """Find document spans that match ``window`` consecutive words of an item.

        A non-empty item in ``items(item_id, text)`` with fewer words forms a single window. A
        window matches where its words appear in order with at most ``slop`` intervening words, and
        the match is ``exact`` if there are none. Overlapping matches with the same item and
        ``exact`` flag are merged into one span with zero-based word positions:
        ``(segment, start, doc_id, item_id, first_word, last_word, exact)``.
        Items are deduplicated, other columns are ignored, and empty input yields no matches.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        # Each word takes at least two bytes of text, and four bytes in every window containing it.
        block_bytes = broadcast_bytes(items.sparkSession) // (2 * (window + 1))
        search_block = partial(self._search_block, window=window, slop=slop)
        return search_in_blocks(
            items.select("item_id", "text").distinct(), block_bytes, search_block
        )

    def _search_block(
        self, items: pa.Table, broadcast: BroadcastFn, window: int, slop: int
    ) -> DataFrame:
        spark = self.table.sparkSession
        terms, windows = _build_windows(
            Texts.of(items["text"].combine_chunks()), window
        )
        n_terms = len(terms)
        query_broadcast = broadcast((windows, items["item_id"].combine_chunks()))
        query_terms = pa.table(
            {"term": terms.cast(pa.binary()), "term_id": np.arange(n_terms)}
        )
        postings = self.postings.join(
            F.broadcast(spark.createDataFrame(query_terms)), "term"
        )
        documents = self.documents.select(*DOCUMENT_KEY, "doc_id")
        item_id_ddl = spark.createDataFrame(
            items.select(["item_id"])[:0]
        ).schema.toDDL()
        added_ddl = f"{item_id_ddl}, first_word int, last_word int, exact boolean"
        schema = output_schema(documents, added_ddl)
        arrow_schema = to_arrow_schema(schema)

        def search_segment(segment: pa.Table) -> pa.Table:
            spans = _find_segment_spans(segment, *query_broadcast.value, n_terms, slop)
            return pa.Table.from_batches([to_record_batch(spans, arrow_schema)])

        index_rows = postings.drop("term").unionByName(
            documents, allowMissingColumns=True
        )
        return index_rows.groupBy("segment").applyInArrow(search_segment, schema)


def _build_segment_rows(batch: pa.RecordBatch) -> tuple[dict, dict]:
    """Build a segment's document and posting rows, leaving one unused position after each document."""
    words = Texts.of(batch["text"]).words()
    term_ids, terms = words.numbered()
    keys = term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)) + parent_indices(
        words.counts
    )
    keys.sort()
    positions = keys.astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    doc_starts = words.offsets[:-1] + np.arange(len(batch))
    documents = {
        **batch_to_columns(batch),
        "start": doc_starts,
        "n_words": words.counts,
    }
    return documents, {"term": terms, "gaps": build_list_array(offsets, gaps)}


def _build_windows(items: Texts, window: int) -> tuple[pa.Array, np.ndarray]:
    """Return the items' vocabulary and one row per distinct window: item index, then term ids."""
    words = items.words()
    term_ids, terms = words.numbered()
    n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
    item_idx = parent_indices(n_windows)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    padded = np.append(term_ids, np.int32(_NO_WORD))
    ends = words.offsets[item_idx + 1]
    columns = [
        padded[np.where(starts + i < ends, starts + i, -1)] for i in range(window)
    ]
    return terms, np.unique(
        np.column_stack([item_idx.astype(np.int32), *columns]), axis=0
    )


def _find_segment_spans(
    segment: pa.Table, windows: np.ndarray, item_ids: pa.Array, n_terms: int, slop: int
) -> dict:
    documents = (
        segment.drop_columns("gaps")
        .filter(segment["start"].is_valid())
        .sort_by("start")
    )
    posting_lists = segment.filter(segment["term_id"].is_valid())
    lengths = list_lengths(posting_lists["gaps"])
    prefix_sums = lengths_to_offsets(list_values(posting_lists["gaps"]))
    positions = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    postings = Postings(
        np.repeat(posting_lists["term_id"].to_numpy(), lengths), positions, n_terms
    )
    doc_starts = documents["start"].to_numpy()

    spans = np.empty((3, 0), np.int64)
    for window_idx, first, last in _find_occurrences(postings, windows[:, 1:], slop):
        same_doc = np.searchsorted(doc_starts, first, "right") == np.searchsorted(
            doc_starts, last, "right"
        )
        is_exact = last - first + 1 == (windows[window_idx, 1:] != _NO_WORD).sum(axis=1)
        new_spans = np.stack([2 * windows[window_idx, 0] + is_exact, first, last])[
            :, same_doc
        ]
        spans = _merge_overlapping_spans(*np.concatenate([spans, new_spans], axis=1))
    span_keys, first, last = spans
    doc_idx = np.searchsorted(doc_starts, first, "right") - 1
    return {
        **{
            name: documents[name].combine_chunks().take(doc_idx)
            for name in documents.column_names
        },
        "item_id": item_ids.take(span_keys // 2),
        "first_word": first - doc_starts[doc_idx],
        "last_word": last - doc_starts[doc_idx],
        "exact": span_keys % 2 == 1,
    }


def _find_occurrences(
    postings: Postings, windows: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window index and the first and last position of every match, in batches.

    Candidate starts are the positions of a window's rarest term minus that term's offset. They are
    then filtered against the offset-adjusted postings of each remaining term, rarest first.
    """
    padding_count = np.iinfo(np.int32).max
    counts = np.append(postings.counts, padding_count).astype(np.int32)[windows]
    min_counts = counts.min(axis=1)
    candidate_windows = np.flatnonzero(min_counts)
    n_candidates = min_counts[candidate_windows].astype(np.int64) * (slop + 1)
    for batch_slice in slice_by_budget(n_candidates, _CANDIDATES_PER_BATCH):
        window_idx = candidate_windows[batch_slice]
        offsets = np.argsort(counts[window_idx], axis=1).astype(np.int32)
        terms = np.take_along_axis(windows[window_idx], offsets, axis=1)
        row = parent_indices(min_counts[window_idx])
        first = postings.positions(terms[:, 0]) - offsets[row, 0]
        candidates = (first[:, None] - np.arange(slop + 1)).clip(0) | row[:, None] << 32
        row, first = np.divmod(distinct(candidates.ravel()), 1 << 32)
        for rank in range(1, windows.shape[1]):
            term = terms[row, rank]
            position = first + offsets[row, rank]
            is_match = (term == _NO_WORD) | postings.between(
                term, position, position + slop
            )
            row, first = row[is_match], first[is_match]
        yield _match_in_order(postings, windows, window_idx[row], first, slop)


def _match_in_order(
    postings: Postings,
    windows: np.ndarray,
    window_idx: np.ndarray,
    first: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidates whose terms occur in order from ``first``, with their earliest end position."""
    terms, last = windows[window_idx], first
    for term in terms.T[1:]:
        last = np.where(term == _NO_WORD, last, postings.first_from(term, last + 1))
    within_slop = last - first < (terms != _NO_WORD).sum(axis=1) + slop
    is_match = within_slop & postings.between(terms[:, 0], first, first)
    return window_idx[is_match], first[is_match], last[is_match]


def _merge_overlapping_spans(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans that share a key and return the stacked ``(keys, first, last)``."""
    order = np.lexsort([first, keys])
    starts = (keys << 32 | first)[order]
    ends = np.maximum.accumulate((keys << 32 | last)[order])
    is_start = starts > np.append(-1, ends)[:-1]
    is_end = np.roll(is_start, -1)
    return np.stack(
        [
            starts[is_start] >> 32,
            starts[is_start] & _LOW_BITS_MASK,
            ends[is_end] & _LOW_BITS_MASK,
        ]
    )
