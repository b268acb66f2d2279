"""Queries that read, index, export and maintain corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.vocabulary import TOP_TERMS_DROPPED, build_vocabulary
from topicloom.plans.term_index import StoredVocabulary
from topicloom.runtime.storage import scratch_path
from topicloom.sources import count_matrix
from topicloom.sources.corpus_store import CorpusStore, split_by_arrival
from topicloom.sources.tables import Tables

EXPORTED_COLUMNS = 200


def load_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, lowercased words of each kind, with line and file counts per word."""
    return Tables(spark, data_dir).lexicon.summary()


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based article indices by path, independent of input order and partitioning."""
    articles = Tables(spark, data_dir).read("articles", "doc_id", "path")
    return add_global_row_number(articles, ["path"], "doc_index")


def scan_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix line's parse status, with an ID and dense vector for valid lines."""
    lines = Tables(spark, data_dir).matrix_lines()
    return count_matrix.scan_count_matrix(lines, scratch_path(spark, "quarantine"))


def export_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts of the top 200 terms after pruning as a text matrix, and read it back."""
    documents = Tables(spark, data_dir).token_lists()
    path = scratch_path(spark, "matrix")
    vocabulary = build_vocabulary(documents, TOP_TERMS_DROPPED, EXPORTED_COLUMNS)
    count_matrix.export_count_matrix(documents, vocabulary, path)
    return count_matrix.read_exported_matrix(spark, path)


def merge_feed_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's put and delete events in two batches and return the merged corpus."""
    tables = Tables(spark, data_dir)
    store = CorpusStore(spark, scratch_path(spark, "corpus"))
    store.add_articles(tables.read("articles"))
    for batch in split_by_arrival(tables.read("article_feed"), 2):
        store.apply_feed(batch)
    return store.articles().select("doc_id", "event_id", "path", "source", "text")


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with counts before and after the feed, keeping term IDs stable."""
    tables = Tables(spark, data_dir)
    vocabulary = StoredVocabulary(
        spark, scratch_path(spark, "vocabulary"), tables.analyzer
    )
    vocabulary.create(tables.texts("modified_at"))
    vocabulary.refresh(tables.read("article_feed"))
    return vocabulary.read()
