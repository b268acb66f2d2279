"""Token lookups against a table with one row per ``term``.

A table within the broadcast limit is looked up map-side, with no shuffle. A larger table is joined
to the exploded tokens, which are then regrouped by document. This requires the columns other than
``tokens`` to uniquely identify each document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    first,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from topicloom.functions.arrays import array_value_counts
from topicloom.operators.joins import lookup_join
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
)
from topicloom.runtime.limits import broadcast_bytes, collect_if_small, measure_bytes

_TOKENS_PER_BATCH = 1 << 18


def look_up_tokens(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with one array per value column of ``lookup_df``, in token order.

    Unknown and null tokens are skipped. Documents with no known tokens get empty arrays.
    """
    collected = collect_if_small(lookup_df)
    if collected is None:
        tokens = _explode_and_join(documents, lookup_df)
        return _regroup_by_document(
            tokens, documents, ["position", *_value_columns(lookup_df)]
        ).drop("position")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        collected.combine_chunks()
    )

    def look_up(batch: pa.RecordBatch) -> Columns:
        return _gather_value_arrays(
            broadcast.value, *find_tokens(batch["tokens"], broadcast.value["term"])
        )

    return _map_side_lookup(documents, look_up, lookup_df, len(collected))


def look_up_terms(
    documents: DataFrame, lookup_df: DataFrame, counts: bool = False
) -> DataFrame:
    """Like :func:`look_up_tokens`, but deduplicate terms and sort by the first value column.

    That column must hold term IDs, most frequent first. For a large table, the lowest IDs that fit
    the broadcast limit are still looked up map-side, and only the remaining tokens are joined. If
    ``counts`` is set, a ``counts`` array holds each term's frequency in the document.
    """
    id_col = _value_columns(lookup_df)[0]
    collected = collect_if_small(lookup_df)
    is_fully_broadcast = collected is not None
    collected = (
        collected if is_fully_broadcast else _collect_broadcast_rows(lookup_df, id_col)
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(collected.sort_by(id_col))

    def look_up(batch: pa.RecordBatch) -> Columns:
        tokens = batch["tokens"]
        terms = broadcast.value["term"]
        offsets, indices, term_counts = find_terms(tokens, terms)
        matched = {
            **_gather_value_arrays(broadcast.value, offsets, indices),
            "counts": build_list_array(offsets, term_counts),
        }
        return (
            matched
            if is_fully_broadcast
            else {**matched, "missed": _unmatched_tokens(tokens, terms)}
        )

    schema_df = lookup_df.withColumn("counts", lit(0)) if counts else lookup_df
    if is_fully_broadcast:
        return _map_side_lookup(documents, look_up, schema_df, len(collected))
    partial_matches = _map_side_lookup(
        documents, look_up, schema_df.withColumn("missed", lit("")), len(collected)
    )
    return _join_unmatched_terms(partial_matches, lookup_df, _value_columns(schema_df))


def find_tokens(
    tokens: pa.Array, terms: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document offsets and the flattened indices of the known tokens in ``terms``."""
    indices = pc.index_in(tokens.flatten(), value_set=terms).fill_null(-1).to_numpy()
    is_known = indices >= 0
    return (
        lengths_to_offsets(is_known)[lengths_to_offsets(list_lengths(tokens))],
        indices[is_known],
    )


def find_terms(tokens: pa.Array, terms: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return document offsets, each document's sorted distinct term indices, and their counts."""
    offsets, indices = find_tokens(tokens, terms)
    doc_keys = np.arange(len(offsets)) << 32
    doc_term_keys = np.repeat(doc_keys[:-1], np.diff(offsets)) | indices
    unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
    return np.searchsorted(unique_keys, doc_keys), unique_keys & 0xFFFFFFFF, counts


def _value_columns(lookup_df: DataFrame) -> list[str]:
    return [name for name in lookup_df.columns if name != "term"]


def _gather_value_arrays(
    table: pa.Table, offsets: np.ndarray, indices: np.ndarray
) -> Columns:
    matched = table.drop_columns("term").take(indices)
    return {
        name: build_list_array(offsets, matched[name].combine_chunks())
        for name in matched.column_names
    }


def _collect_broadcast_rows(lookup_df: DataFrame, id_col: str) -> pa.Table:
    """Collect the rows with the lowest IDs, roughly as many as fit the broadcast limit."""
    n_rows = (
        lookup_df.count()
        * broadcast_bytes(lookup_df.sparkSession)
        // measure_bytes(lookup_df)
    )
    while (
        collected := collect_if_small(
            lookup_df.filter(col(id_col).between(0, n_rows - 1))
        )
    ) is None:
        n_rows //= 2
    return collected


def _unmatched_tokens(tokens: pa.Array, terms: pa.ChunkedArray) -> pa.ListArray:
    is_unmatched = pc.invert(pc.is_in(tokens.flatten(), value_set=terms))
    offsets = lengths_to_offsets(np.asarray(is_unmatched))[
        lengths_to_offsets(list_lengths(tokens))
    ]
    return build_list_array(offsets, tokens.flatten().filter(is_unmatched))


def _join_unmatched_terms(
    partial_matches: DataFrame, lookup_df: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Join each distinct ``missed`` token, passing map-side matches through in an extra row."""
    key_cols = partial_matches.drop("missed", *value_cols).columns
    unmatched = transform(
        array_value_counts(array_compact("missed")),
        lambda entry: struct(entry.value, entry.n, lit(None).alias("found")),
    )
    placeholder_fields = lit(None).alias("value"), lit(0).alias("n")
    matched = array(struct(*placeholder_fields, struct(*value_cols).alias("found")))
    terms = partial_matches.select(
        *key_cols, inline(concat(matched, unmatched)).alias("term", "counts", "found")
    )
    joined = lookup_join(terms, lookup_df, "term", "left", spread_by=key_cols)
    rare_matches = collect_list(
        when(col(value_cols[0]).isNotNull(), struct(*value_cols))
    )
    grouped = joined.groupBy(*key_cols).agg(
        first("found", ignorenulls=True).alias("found"),
        sort_array(rare_matches).alias("rare"),
    )
    merged_cols = (
        concat(f"found.{name}", f"rare.{name}").alias(name) for name in value_cols
    )
    return grouped.select(*key_cols, *merged_cols)


def _map_side_lookup(
    documents: DataFrame,
    look_up: Callable[[pa.RecordBatch], Columns],
    schema_df: DataFrame,
    n_terms: int,
) -> DataFrame:
    added_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in schema_df.dtypes if name != "term"
    )
    # Each call rebuilds the hash table, so a batch should have at least as many tokens as the
    # table has terms.
    batch_tokens = max(_TOKENS_PER_BATCH, 2 * n_terms)
    return derive_columns(
        documents,
        look_up,
        added_schema,
        dropped=["tokens"],
        sized_by="tokens",
        budget=batch_tokens,
    )


def _explode_and_join(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join exploded tokens, keeping one row per empty document; ``known`` is true or null."""
    key_cols = documents.drop("tokens").columns
    tokens = documents.select(
        *key_cols, posexplode_outer("tokens").alias("position", "term")
    )
    flagged_lookup = lookup_df.withColumn("known", lit(True))
    return lookup_join(tokens, flagged_lookup, "term", "left", spread_by=key_cols)


def _regroup_by_document(
    terms: DataFrame, documents: DataFrame, value_cols: list[str]
) -> DataFrame:
    key_cols = documents.drop("tokens").columns
    entries = sort_array(collect_list(when(col("known"), struct(*value_cols))))
    grouped = terms.groupBy(*key_cols).agg(entries.alias("entries"))
    return grouped.select(*key_cols, *(f"entries.{name}" for name in value_cols))
