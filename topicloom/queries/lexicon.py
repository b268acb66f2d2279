"""Queries that measure the impact of the word lists and suggest new entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import lexicon_tuning
from topicloom.operators.segmentation import segment
from topicloom.operators.word_sets import MAIN, USER
from topicloom.sources.tables import Tables


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each stop list would remove, and how many no other list covers."""
    tables = Tables(spark, data_dir)
    return lexicon_tuning.stop_list_impact(tables.token_lists(), tables.lexicon)


def user_dictionary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts that change when the user dictionary is enabled."""
    tables = Tables(spark, data_dir)
    return lexicon_tuning.user_dictionary_impact(tables.texts(), tables.lexicon)


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of out-of-vocabulary single-character tokens seen in at least three articles."""
    tables = Tables(spark, data_dir)
    return lexicon_tuning.new_word_candidates(tables.texts("source"), tables.lexicon)


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur at least 50 times as often as expected by chance."""
    tables = Tables(spark, data_dir)
    segmented = segment(tables.texts(), tables.lexicon.words(MAIN))
    return lexicon_tuning.phrase_candidates(segmented, tables.lexicon.words(USER))
