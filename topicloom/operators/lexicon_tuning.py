"""Measure the impact of word lists on a corpus and suggest missing words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    log,
)

from topicloom.operators.joins import lookup_join
from topicloom.operators.segmentation import extract_unmatched_spans, segment
from topicloom.operators.terms import DOC_KEY, explode_terms, term_counts
from topicloom.operators.word_sets import MAIN, STOP, USER, Lexicon, WordSet
from topicloom.runtime.storage import materialize


def stop_list_impact(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the ``tokens`` each stop list would remove, and how many no other list would."""
    stop_words = lexicon.lines.filter(col("kind") == STOP)
    files_by_word = stop_words.groupBy("word").agg(
        collect_set("file_name").alias("files")
    )
    words = explode_terms(documents, "tokens", "doc_id").selectExpr(
        "doc_id", "lower(term) AS word"
    )
    match_counts = (
        lookup_join(words, files_by_word, "word", spread_by=DOC_KEY)
        .selectExpr(
            "doc_id", "word", "size(files) = 1 AS alone", "explode(files) AS file_name"
        )
        .groupBy("file_name")
        .agg(
            count_distinct("word").alias("n_words_seen"),
            count("*").alias("n_tokens"),
            count_distinct("doc_id").alias("n_docs"),
            count_if("alone").alias("n_tokens_only_here"),
        )
    )
    list_sizes = stop_words.groupBy("file_name").agg(
        count_distinct("word").alias("n_words")
    )
    return list_sizes.join(match_counts, "file_name", "left").fillna(0)


def user_dictionary_impact(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the terms whose frequency changes when user words are added to the dictionary."""
    # Scan the texts twice so that tasks do not need a second Python worker, which would also have
    # to pass through the first segmentation.
    texts = documents.select("doc_id", "text")
    before = segment(texts, lexicon.words(MAIN)).withColumn("after", lit(False))
    after = segment(texts, lexicon.words(MAIN, USER)).withColumn("after", lit(True))
    counts = (
        explode_terms(before.unionByName(after), "tokens", "after")
        .groupBy("term")
        .agg(
            count_if(~col("after")).alias("n_before"),
            count_if("after").alias("n_after"),
        )
        .filter("n_before != n_after")
    )
    return lexicon.words(USER).mark(counts, col("term"), "is_user_word")


def new_word_candidates(
    documents: DataFrame, lexicon: Lexicon, min_docs: int = 3
) -> DataFrame:
    """Find recurring Han spans that segment into single characters with no dictionary match.

    ``documents`` must have ``doc_id``, ``source`` and ``text`` columns.
    """
    unmatched_spans = extract_unmatched_spans(documents, lexicon.words(MAIN, USER))
    return (
        term_counts(unmatched_spans, "source")
        .groupBy(col("term").alias("candidate"))
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_occurrences").alias("n_occurrences"),
            count("source").alias("n_sources"),
        )
        .filter(col("n_docs") >= min_docs)
    )


def phrase_candidates(
    documents: DataFrame, dictionary: WordSet, min_count: int = 5, min_ratio: int = 50
) -> DataFrame:
    """Find bigrams in ``tokens`` that occur at least ``min_ratio`` times as often as by chance.

    ``is_listed`` indicates whether the concatenated bigram is already in ``dictionary``.
    """
    next_tokens = expr("slice(tokens, 2, array_size(tokens))").alias("right_term")
    bigrams = inline(arrays_zip(col("tokens").alias("left_term"), next_tokens))
    bigram_counts = materialize(
        documents.select(bigrams)
        .dropna()
        .groupBy("left_term", "right_term")
        .agg(count("*").alias("n"))
    )
    total = bigram_counts.agg(F.sum("n")).first()[0] or 0

    candidates = bigram_counts.filter(col("n") >= min_count)
    for side, other_side in (("left_term", "right_term"), ("right_term", "left_term")):
        # Prune terms whose marginal probability exceeds 1 / min_ratio: they cannot reach the ratio.
        marginals = bigram_counts.groupBy(side).agg(F.sum("n").alias(f"n_{side}"))
        eligible_terms = marginals.filter(
            col(f"n_{side}").between(min_count, total // min_ratio)
        )
        candidates = lookup_join(
            candidates, materialize(eligible_terms), side, spread_by=[other_side]
        )

    observed = col("n").cast("decimal(19, 0)") * total
    expected = col("n_left_term").cast("decimal(19, 0)") * col("n_right_term")
    phrases = candidates.filter(observed >= min_ratio * expected).select(
        "left_term",
        "right_term",
        "n",
        log(observed.cast("double") / expected).alias("pmi"),
    )
    return dictionary.mark(phrases, concat("left_term", "right_term"), "is_listed")
