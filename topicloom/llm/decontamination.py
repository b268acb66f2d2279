"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from topicloom.llm.positional_index import DOCUMENT_KEY, PositionalIndex
from topicloom.llm.removal import filter_by_document_keys
from topicloom.runtime.storage import materialize, scratch_path


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` for every indexed document.

    ``n_hit`` counts the words covered by the spans that :meth:`PositionalIndex.search` finds for
    ``benchmark(item_id, text)``, and ``item_ids`` holds the sorted, distinct matching ids. Items
    with a null id count towards ``n_hit`` but are not listed. Null and empty texts never match.
    """
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("last_word") - greatest(prev_max_end, col("first_word") - 1)
    hits = (
        index.search(benchmark, window, slop)
        .withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    return index.documents.join(hits, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, leaving all columns unchanged.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty
    texts are kept, and an empty benchmark drops nothing. ``documents`` is read twice.
    """
    index = PositionalIndex.build(
        documents, scratch_path(documents.sparkSession, "index")
    )
    spans = index.search(benchmark, window, slop)
    contaminated = index.documents.join(spans, DOCUMENT_KEY, "semi").select(
        "doc_id", "text_hash"
    )
    return filter_by_document_keys(
        documents, materialize(contaminated.distinct()), "anti"
    )
