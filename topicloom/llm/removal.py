"""Filter documents by key with a semi or anti join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from topicloom.llm.columns import unique_column_name
from topicloom.operators.joins import broadcast_if_small


def filter_by_document_keys(
    documents: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents that match the materialized ``doc_keys``.

    The join key in ``doc_keys(doc_id, text_hash)`` includes the ``xxhash64`` of the text to
    distinguish documents with duplicate or null ids. All columns are returned unchanged.
    """
    key_name = unique_column_name(documents, "listed")
    keys = broadcast_if_small(
        doc_keys.select(struct("doc_id", "text_hash").alias(key_name))
    )
    key = col(key_name)
    condition = col("doc_id").eqNullSafe(key["doc_id"]) & (
        xxhash64("text") == key["text_hash"]
    )
    return documents.join(keys, condition, how)
