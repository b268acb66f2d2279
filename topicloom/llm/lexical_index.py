"""BM25 search over a corpus, using integer arithmetic for identical rankings on every machine.

The inverted index is partitioned by document into segments of a few megabytes of text, one row
each. Posting lists do not grow with the corpus, and neither indexing nor searching shuffles
postings: each task emits only a query's top-k documents and the document frequencies of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.llm.additions import addition, read_full_table
from topicloom.llm.blocks import BroadcastFn, search_in_blocks
from topicloom.llm.interval_search import (
    DOCUMENT_BITS,
    ImpactLists,
    IntervalSearch,
    QueryBatch,
)
from topicloom.llm.ragged import parent_indices, positions_in_runs, concat_ranges
from topicloom.llm.texts import Texts
from topicloom.operators.ordering import top_per_group
from topicloom.runtime.batches import (
    Columns,
    bounded_batches,
    build_list_array,
    lengths_to_offsets,
    to_record_batch,
)
from topicloom.runtime.limits import broadcast_bytes
from topicloom.runtime.versions import Version, VersionedFolder

# A segment's posting lists are concatenated in ``terms`` order and stored as raw arrays.
_SEGMENT_SCHEMA = (
    "n_worded bigint, n_terms bigint, lengths array<int>, terms array<binary>,"
    " list_sizes array<int>, documents binary, frequencies binary"
)
_DOCUMENT_TYPE, _FREQUENCY_TYPE = "<u2", "<u4"
# A query token takes at least two bytes of text, and fewer than this many once encoded.
_BYTES_PER_QUERY_BYTE = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 ranking function, with ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_hundredths: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def term_weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return inverse document frequencies in thousandths."""
        idfs = (
            math.log((2 * n_documents + 2) / (2 * df + 1))
            for df in doc_frequencies.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def length_norms(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return document length norms in hundredths. Intermediate products may exceed 64 bits."""
        b = self.b_hundredths
        return np.array(
            [100 - b + b * n * n_documents // max(n_terms, 1) for n in lengths.tolist()]
        )

    def saturations(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths."""
        return (
            1_000_000_000 * frequencies // (1000 * frequencies + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index stored as a table of segments, tokenized with :meth:`Texts.words`."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> LexicalIndex:
        """Index every token of ``documents(doc_id, text)`` and publish the index at ``path``.

        Each row is a separate document, even with a null or duplicate id. Texts are not truncated.
        Texts that are null or have no tokens never match and are excluded from corpus statistics.
        Other columns are ignored, and empty input produces an index that returns no results.
        """
        with VersionedFolder(documents.sparkSession, path).publish() as version:
            _write_segments(documents.select("doc_id", "text"), version, segment_bytes)
        return cls(version.table())

    @classmethod
    def extend(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> LexicalIndex:
        """Append documents to the index at ``path`` without reading or rewriting its segments.

        Statistics are aggregated at query time, so rankings match a full rebuild. Rows are handled
        as in :meth:`build`; a row with an existing id is appended, not upserted.
        """
        folder = VersionedFolder(documents.sparkSession, path)
        id_type = folder.current().table().schema["doc_ids"].dataType.elementType
        with addition(folder) as version:
            new_documents = documents.select(col("doc_id").cast(id_type), "text")
            _write_segments(new_documents, version, segment_bytes)
        return cls(read_full_table(folder, version))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        folder = VersionedFolder(spark, path)
        return cls(read_full_table(folder, folder.current()))

    def search(
        self, items: DataFrame, count: int = 10, ranking: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the top documents per ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

        Results match exhaustive scoring. Only positive scores are returned, so an item with null
        text or no tokens yields no rows. Terms are weighted by their frequency in the item. Ties are
        broken by ascending ``doc_id``, nulls first. Items are deduplicated, different texts with
        the same id are ranked separately, and other columns are ignored.
        """
        if count < 1:
            raise ValueError("count must be at least 1")
        totals = (
            self.segments.agg(F.sum("n_worded"), F.sum("n_terms")).fillna(0).first()
        )
        search_fn = partial(
            self._search_block, count=count, ranking=ranking, totals=tuple(totals)
        )
        block_bytes = broadcast_bytes(items.sparkSession) // _BYTES_PER_QUERY_BYTE
        return search_in_blocks(
            items.select("item_id", "text").distinct(), block_bytes, search_fn
        )

    def _search_block(
        self,
        items: pa.Table,
        broadcast: BroadcastFn,
        count: int,
        ranking: Bm25,
        totals: tuple[int, int],
    ) -> DataFrame:
        terms, queries = _queries(Texts.of(items["text"].combine_chunks()))
        terms_bc = broadcast(terms)
        weights = ranking.term_weights(self._document_counts(terms_bc), totals[0])
        # Broadcast a plain tuple: pickle references classes by module, which executors may lack.
        queries_bc = broadcast(
            (tuple(queries), weights, items["item_id"].combine_chunks())
        )
        schema = (
            StructType.fromDDL("query bigint, score bigint")
            .add("item_id", from_arrow_type(items["item_id"].type))
            .add("doc_id", self.segments.schema["doc_ids"].dataType.elementType)
        )
        arrow_schema = to_arrow_schema(schema)

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, weights, item_ids = queries_bc.value
            searcher = IntervalSearch(QueryBatch(*queries), count)
            for segment in _iter_segments(batches):
                norms = ranking.length_norms(
                    segment["lengths"].values.to_numpy(), *totals
                )
                offsets, documents, frequencies = _postings(segment, terms_bc.value)
                impacts = ranking.saturations(frequencies, norms[documents])
                impacts *= np.repeat(weights, np.diff(offsets))
                postings = ImpactLists(offsets, documents, impacts)
                top_k = _top_k_per_query(
                    searcher.search(postings, len(norms)), segment, count
                )
                yield to_record_batch(
                    {**top_k, "item_id": item_ids.take(top_k["query"])}, arrow_schema
                )

        hits = self.segments.mapInArrow(search_partition, schema)
        ranked = top_per_group(hits, ["query"], [desc("score"), "doc_id"], count)
        return ranked.select("item_id", "rank", "doc_id", "score")

    def _document_counts(self, terms_bc: Broadcast[pa.Array]) -> np.ndarray:
        """Return the corpus-wide document frequency of each query term."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(terms_bc.value), np.int64)
            for segment in _iter_segments(batches):
                counts += _locate_posting_lists(segment, terms_bc.value)[1]
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        segment_terms = self.segments.select("terms", "list_sizes")
        partial_counts = segment_terms.mapInArrow(
            count_partition, "term bigint, n bigint"
        )
        total_counts = (
            partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(len(terms_bc.value), np.int64)
        counts[total_counts["term"].to_numpy()] = total_counts["n"].to_numpy()
        return counts


def _write_segments(documents: DataFrame, version: Version, segment_bytes: int) -> None:
    schema = StructType.fromDDL(
        f"doc_ids array<{documents.dtypes[0][1]}>, {_SEGMENT_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    max_documents = 1 << DOCUMENT_BITS

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", segment_bytes):
            for start in range(0, len(batch), max_documents):
                yield to_record_batch(
                    _build_segment(batch.slice(start, max_documents)), arrow_schema
                )

    # Readers load a whole row group, so write one segment per group to bound their memory use.
    write_options = {"parquet.block.row.count.limit": "1", "compression": "zstd"}
    version.write_table(
        documents.mapInArrow(index_partition, schema), options=write_options
    )


def _build_segment(batch: pa.RecordBatch) -> Columns:
    """Build one segment, randomizing document order so sorted input cannot skew interval splits."""
    batch = batch.take(np.random.default_rng(0).permutation(len(batch)))
    words = Texts.of(batch["text"]).words()
    term_ids, terms = words.numbered()
    occurrences = term_ids.astype(np.int64) << DOCUMENT_BITS | parent_indices(
        words.counts
    )
    postings, frequencies = np.unique(occurrences, return_counts=True)
    list_columns = {
        "doc_ids": batch["doc_id"],
        "lengths": words.counts,
        "terms": terms,
        "list_sizes": np.bincount(postings >> DOCUMENT_BITS),
    }
    return {
        **{
            name: build_list_array([0, len(values)], values)
            for name, values in list_columns.items()
        },
        "n_worded": np.array([np.count_nonzero(words.counts)]),
        "n_terms": np.array([len(term_ids)]),
        "documents": pa.array([postings.astype(_DOCUMENT_TYPE).tobytes()]),
        "frequencies": pa.array([frequencies.astype(_FREQUENCY_TYPE).tobytes()]),
    }


def _queries(texts: Texts) -> tuple[pa.Array, QueryBatch]:
    """Tokenize query texts and return the vocabulary and the queries encoded as term ids."""
    words = texts.words()
    term_ids, terms = words.numbered()
    pairs, frequencies = np.unique(
        parent_indices(words.counts) << 32 | term_ids, return_counts=True
    )
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return terms.cast(pa.binary()), QueryBatch(offsets, pairs & 0xFFFFFFFF, frequencies)


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return chain.from_iterable(batch.to_struct_array() for batch in batches)


def _locate_posting_lists(
    segment: pa.StructScalar, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and length of each term's posting list in a segment, or 0 if absent."""
    term_ids = (
        pc.index_in(segment["terms"].values, value_set=terms).fill_null(-1).to_numpy()
    )
    all_sizes = segment["list_sizes"].values.to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    starts, sizes = np.zeros((2, len(terms)), np.int64)
    starts[term_ids[matched]], sizes[term_ids[matched]] = (
        lengths_to_offsets(all_sizes)[matched],
        all_sizes[matched],
    )
    return starts, sizes


def _postings(segment: pa.StructScalar, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Read the posting lists for ``terms`` as offsets, document indices and term frequencies."""
    starts, sizes = _locate_posting_lists(segment, terms)
    indices = concat_ranges(starts, sizes)
    documents = np.frombuffer(segment["documents"].as_buffer(), _DOCUMENT_TYPE)[indices]
    frequencies = np.frombuffer(segment["frequencies"].as_buffer(), _FREQUENCY_TYPE)[
        indices
    ]
    return (
        lengths_to_offsets(sizes),
        documents.astype(np.int64),
        frequencies.astype(np.int64),
    )


def _top_k_per_query(hits: np.ndarray, segment: pa.StructScalar, count: int) -> Columns:
    """Keep the top ``count`` hits per query to avoid shuffling large groups of tied duplicates."""
    doc_ids = segment["doc_ids"].values
    id_ranks = pc.rank(doc_ids, null_placement="at_start").to_numpy()
    hits = hits[np.lexsort((id_ranks[hits["document"]], -hits["score"], hits["query"]))]
    top_k = hits[positions_in_runs(hits["query"]) < count]
    top_k_ids = doc_ids.take(top_k["document"])
    return {"query": top_k["query"], "score": top_k["score"], "doc_id": top_k_ids}
