"""Term counts for documents, represented as rows with a ``tokens`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode_outer,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
)

from topicloom.functions.arrays import array_value_counts
from topicloom.functions.tokens import distinct_tokens, drop_null_tokens

DOC_KEY = ("doc_id",)


def explode_terms(
    documents: DataFrame, tokens: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``tokens`` into one ``term`` row per non-null element, retaining ``keep_cols``.

    Avoids plain ``explode``, for which Spark adds an empty-array filter that re-evaluates the array.
    """
    exploded = documents.select(*keep_cols, explode_outer(tokens).alias("term"))
    return exploded.filter(col("term").isNotNull())


def doc_term_counts(documents: DataFrame) -> DataFrame:
    """Return ``(term, n, first_seen)`` per document and distinct term, without a shuffle."""
    keep_cols = documents.drop("tokens").columns
    by_first_position = sort_array(array_value_counts(drop_null_tokens(col("tokens"))))
    return documents.select(
        *keep_cols, posexplode(by_first_position).alias("place", "run")
    ).select(
        *keep_cols,
        col("run.value").alias("term"),
        col("run.n").cast("long").alias("n"),
        (col("place") + 1).alias("first_seen"),
    )


def doc_word_counts(documents: DataFrame) -> DataFrame:
    """Count each document's total tokens (``n_tokens``) and distinct tokens (``n_words``)."""
    tokens = col("tokens")
    return documents.withColumns(
        {
            "n_tokens": size(drop_null_tokens(tokens)),
            "n_words": size(distinct_tokens(tokens)),
        }
    ).drop("tokens")


def term_counts(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(term, n_docs, n_occurrences)`` overall or per group, in one scan and one shuffle."""
    distinct_and_all = array(array_distinct("tokens"), "tokens")
    token_lists = documents.select(
        *group_cols, posexplode_outer(distinct_and_all).alias("list", "tokens")
    )
    return (
        explode_terms(token_lists, "tokens", *group_cols, "list")
        .groupBy(*group_cols, "term")
        .agg(
            count_if(col("list") == 0).alias("n_docs"),
            count_if(col("list") == 1).alias("n_occurrences"),
        )
    )
