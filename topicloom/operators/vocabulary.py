"""Build ``(term_id, term, n)`` vocabularies and encode documents as sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, desc, size

from topicloom.functions.tokens import drop_null_tokens
from topicloom.operators.lookup import look_up_terms, look_up_tokens
from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.terms import explode_terms

# Number of most frequent terms to treat as corpus-specific stop words.
TOP_TERMS_DROPPED = 5


def build_vocabulary(
    documents: DataFrame,
    drop_top: int = 0,
    max_terms: int | None = None,
    binary: bool = True,
) -> DataFrame:
    """Build a vocabulary with 0-based ids ordered by descending count ``n``, then by code point.

    ``n`` is the document frequency if ``binary``, otherwise the total occurrence count. The
    ``drop_top`` most frequent terms are dropped, and the rest are capped at ``max_terms`` if set.
    """
    tokens = array_distinct("tokens") if binary else "tokens"
    counts = explode_terms(documents, tokens).groupBy("term").agg(count("*").alias("n"))
    terms = number_terms(counts, -drop_top).filter(col("term_id") >= 0)
    return terms if max_terms is None else terms.filter(col("term_id") < max_terms)


def number_terms(counts: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive ids to ``(term, n)`` rows by descending ``n``, then by code point."""
    numbered = add_global_row_number(counts, [desc("n"), "term"], "term_id", first_id)
    return numbered.select(col("term_id").cast("int"), *counts.columns)


def encode_tokens(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``term_ids``, preserving order and duplicates; add ``n_unknown``."""
    with_length = documents.withColumn("_length", size(drop_null_tokens(col("tokens"))))
    encoded = look_up_tokens(
        with_length, vocabulary.selectExpr("term", "term_id AS term_ids")
    )
    return encoded.withColumn("n_unknown", col("_length") - size("term_ids")).drop(
        "_length"
    )


def vectorize(
    documents: DataFrame, vocabulary: DataFrame, binary: bool = True
) -> DataFrame:
    """Replace ``tokens`` with a sparse vector, ignoring unknown terms and keeping empty documents.

    ``indices`` holds the term ids in ascending order. If ``binary``, each value is implicitly 1;
    otherwise ``counts`` holds the term frequencies.
    """
    return look_up_terms(
        documents, vocabulary.selectExpr("term", "term_id AS indices"), not binary
    )


def vectorize_with_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build binary vectors with a ``terms`` array of the strings corresponding to ``indices``."""
    lookup_table = vocabulary.selectExpr("term", "term_id AS indices", "term AS terms")
    return look_up_terms(documents, lookup_table)
