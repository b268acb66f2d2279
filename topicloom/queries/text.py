"""Queries for tokenizing text and cleaning token lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    lit,
    size,
)

from topicloom.functions import tokens as token_lists
from topicloom.functions.text import concat_lines, join_lines_with_spaces, split_lines
from topicloom.operators import analysis
from topicloom.operators.joins import union_named
from topicloom.operators.learned_segmentation import concat_tokens
from topicloom.operators.segmentation import segment
from topicloom.operators.terms import explode_terms
from topicloom.operators.word_sets import MAIN, MEASURE, STOP, USER
from topicloom.plans.model_selection import split_by_date
from topicloom.plans.segmenter_training import train_segmenter
from topicloom.queries.training import HELD_OUT_FROM
from topicloom.runtime.storage import scratch_path
from topicloom.sources.tables import Tables


def flatten_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article's lines in two ways: trimmed with no separator, and space-separated."""
    text = col("text")
    return (
        Tables(spark, data_dir)
        .read("articles")
        .select(
            "doc_id",
            size(split_lines(text)).alias("n_lines"),
            concat_lines(text).alias("concat_text"),
            join_lines_with_spaces(text).alias("space_text"),
        )
    )


def segment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each article by longest match against the main dictionary."""
    tables = Tables(spark, data_dir)
    return segment(tables.texts(), tables.lexicon.words(MAIN))


def segment_with_user_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment articles with the main and user dictionaries, counting tokens only in the latter."""
    tables = Tables(spark, data_dir)
    lexicon = tables.lexicon
    segmented = segment(tables.texts(), lexicon.words(MAIN, USER))
    flagged = (
        lexicon.words(USER)
        .without(lexicon.words(MAIN))
        .flag(segmented, col("tokens"), "is_user")
    )
    n_user = coalesce(array_size(array_remove("is_user", False)), lit(0))
    return flagged.select("doc_id", "tokens", n_user.alias("n_user"))


def segment_resolving_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's most likely segmentation, keeping codes, numerals and quantities intact."""
    tables = Tables(spark, data_dir)
    analyzer = analysis.Analyzer(tables.lexicon, mend_lines=False, by_context=True)
    return analyzer.words(tables.texts())


def learn_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier pre-segmented documents, then segment articles and held-out documents."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "segmenter")
    documents = tables.token_lists("published_at")
    segmenter, _ = train_segmenter(documents, tables.lexicon, HELD_OUT_FROM, output_dir)
    held_out = concat_tokens(split_by_date(documents, HELD_OUT_FROM)[1]).select(
        "doc_id", "text"
    )
    texts = union_named(
        {"articles": tables.texts(), "segmented_docs": held_out}, "corpus"
    )
    return segmenter.segment(texts, ["corpus", "doc_id"])


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's analyzed tokens and its distinct word count including stop words."""
    tables = Tables(spark, data_dir)
    return tables.analyzer.analyze_counting(tables.texts())


def analyze_with_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's analyzed tokens with the stop lists also applied."""
    tables = Tables(spark, data_dir)
    return analysis.Analyzer(tables.lexicon, use_stop_lists=True).analyze(
        tables.texts()
    )


def segment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze each line independently and return its tokens and distinct word count."""
    tables = Tables(spark, data_dir)
    lines = analysis.explode_lines(tables.texts())
    analyzer = analysis.Analyzer(tables.lexicon, mend_lines=False)
    return analyzer.analyze_counting(lines, key=["doc_id", "line_no"])


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each segmented document's tokens, keeping the first occurrence."""
    documents = Tables(spark, data_dir).read("segmented_docs", "doc_id", "tokens")
    return documents.withColumn("tokens", token_lists.distinct_tokens(col("tokens")))


def is_stop_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token in the corpus and flag built-in stop words."""
    terms = explode_terms(Tables(spark, data_dir).read("segmented_docs"), "tokens")
    return terms.groupBy(col("term").alias("token")).agg(
        token_lists.is_stop_word(col("term")).alias("is_stop"), count("*").alias("n")
    )


def merge_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge numbers with their measure words in each segmented document."""
    tables = Tables(spark, data_dir)
    measure_words = tables.lexicon.words(MEASURE)
    return _apply_and_count_removed_tokens(
        tables, lambda df: analysis.merge_quantities(df, measure_words), "n_merged"
    )


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove built-in stop words from each segmented document."""
    tables = Tables(spark, data_dir)
    filtered_tokens = token_lists.drop_stop_words(col("tokens"))
    return _apply_and_count_removed_tokens(
        tables, lambda df: df.withColumn("tokens", filtered_tokens), "n_dropped"
    )


def drop_listed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop list words from each segmented document, ignoring case."""
    tables = Tables(spark, data_dir)
    stop_words = tables.lexicon.words(STOP)
    return _apply_and_count_removed_tokens(
        tables, lambda df: analysis.drop_listed_words(df, stop_words), "n_dropped"
    )


def _apply_and_count_removed_tokens(
    tables: Tables, transform: Callable[[DataFrame], DataFrame], count_col: str
) -> DataFrame:
    """Apply ``transform`` to the segmented documents and count removed tokens in ``count_col``."""
    non_null_tokens = token_lists.drop_null_tokens(col("tokens")).alias("tokens")
    documents = tables.token_lists().select("doc_id", non_null_tokens)
    transformed = transform(documents.withColumn("before", size("tokens")))
    return transformed.selectExpr(
        "doc_id", "tokens", f"before - size(tokens) AS {count_col}"
    )
