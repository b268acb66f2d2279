"""Queries for term counting, vocabulary indexing and document vectorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, size

from topicloom.functions.tokens import distinct_tokens
from topicloom.lda import online
from topicloom.lda.corpus import require_nonempty_vocabulary
from topicloom.operators import sketches, terms, vocabulary
from topicloom.operators.joins import union_named
from topicloom.sources.count_matrix import matrix_size
from topicloom.sources.tables import Tables


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's frequency and order of first occurrence per document."""
    return terms.doc_term_counts(Tables(spark, data_dir).token_lists())


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct tokens per document, including stop words."""
    return terms.doc_word_counts(_documents(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and total occurrence count of each term."""
    return terms.term_counts(_documents(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored entry counts and mini-batch fractions for the sparse and dense corpora."""
    tables = Tables(spark, data_dir)
    binary_counts = array_repeat(lit(1.0), size(distinct_tokens(col("tokens"))))
    sparse_counts = tables.read("segmented_docs").select(binary_counts.alias("counts"))
    dense_stats = online.with_batch_fraction(matrix_size(tables.read("matrix_lines")))
    return union_named(
        {"sparse": online.corpus_size(sparse_counts), "dense": dense_stats}, "corpus"
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full vocabulary, indexed by descending document frequency."""
    return vocabulary.build_vocabulary(_documents(spark, data_dir))


def prune_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary without its five most frequent terms (corpus-specific stop words)."""
    return vocabulary.build_vocabulary(
        _documents(spark, data_dir), vocabulary.TOP_TERMS_DROPPED
    )


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as the current model's term IDs, dropping out-of-vocabulary tokens."""
    tables = Tables(spark, data_dir)
    return vocabulary.encode_tokens(tables.token_lists(), tables.vocabulary())


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sparse count vector over the current model's vocabulary."""
    tables = Tables(spark, data_dir)
    model_vocab = tables.vocabulary()
    vectors = vocabulary.vectorize(tables.token_lists(), model_vocab, binary=False)
    return vectors.select(
        "doc_id", lit(model_vocab.count()).alias("width"), "indices", "counts"
    )


def fit_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pruned vocabulary and return each document's training vector and terms."""
    documents = Tables(spark, data_dir).token_lists()
    pruned_vocab = vocabulary.build_vocabulary(documents, vocabulary.TOP_TERMS_DROPPED)
    vocab_size = lit(require_nonempty_vocabulary(pruned_vocab)).alias("width")
    vectors = vocabulary.vectorize_with_terms(documents, pruned_vocab)
    return vectors.select("doc_id", vocab_size, "indices", "terms")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, overall and per source, for sizing a model."""
    return sketches.approx_vocabulary_size(
        Tables(spark, data_dir).read("segmented_docs")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of all occurrences."""
    return sketches.approx_frequent_terms(_documents(spark, data_dir))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vector length quantiles, overall and per source, to spot unusable documents."""
    return sketches.approx_length_quantiles(
        Tables(spark, data_dir).read("segmented_docs")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("segmented_docs", "doc_id", "tokens")
