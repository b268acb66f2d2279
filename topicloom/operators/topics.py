"""Summarize topics by their terms and documents.

``terms`` holds a model's rows of ``term`` and a ``mass`` array. ``models`` lists the key columns
that identify each model when a table holds several. ``weights_df`` holds rows of ``doc_id`` and a
``weights`` array, which is all zeros for documents with no in-vocabulary terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    collect_list,
    desc,
    explode_outer,
    first,
    isnull,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from topicloom.functions.arrays import array_from_template
from topicloom.functions.mixtures import round_for_ranking, dominant_topic
from topicloom.functions.tokens import distinct_tokens
from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import top_per_group
from topicloom.runtime.storage import materialize


def filter_scorable(weights_df: DataFrame) -> DataFrame:
    """Keep documents with at least one in-vocabulary term."""
    return weights_df.filter(array_max("weights") > 0)


def by_topic(weights_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each document's weights into ``(topic, weight)`` rows, retaining ``keep_cols``."""
    return weights_df.select(*keep_cols, posexplode("weights").alias("topic", "weight"))


def explode_ranked_topics(
    documents: DataFrame, pairs: Column, *keep_cols: str
) -> DataFrame:
    """Explode a sorted array of ``(weight, topic)`` pairs into rows with a 1-based ``rank``."""
    ranked = documents.select(*keep_cols, posexplode(pairs).alias("place", "pair"))
    return ranked.select(
        *keep_cols, (col("place") + 1).alias("rank"), "pair.topic", "pair.weight"
    )


def term_masses(terms: DataFrame) -> DataFrame:
    """Explode the ``mass`` array into one row per term and ``topic``."""
    return terms.select(
        *terms.drop("mass").columns, posexplode("mass").alias("topic", "mass")
    )


def topic_terms(terms: DataFrame, models: Sequence[str] = ()) -> DataFrame:
    """Return :func:`term_masses` rows with ``topic_mass`` and the term's normalized ``weight``."""
    masses = _explode_topic_terms(terms, models)
    totals = materialize(_topic_masses(masses))
    return _with_weight(lookup_join(masses, totals, "_topic", spread_by=["term"]))


def top_terms(
    terms: DataFrame, count: int = 20, models: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` :func:`topic_terms` rows per topic by mass, with their ``rank``.

    Ties are broken by ascending ``term_id``, or by code point if that column is absent.
    """
    masses = _explode_topic_terms(terms, models)
    tie_break = "term_id" if "term_id" in terms.columns else "term"
    ranked = top_per_group(masses, ["topic", *models], [desc("mass"), tie_break], count)
    return _with_weight(ranked.join(_topic_masses(masses), "_topic"))


def top_term_lists(
    terms: DataFrame, count: int, models: Sequence[str] = ()
) -> DataFrame:
    """Return one row per topic with ``topic_mass`` and a ``top_terms`` array by descending mass."""
    ranked = sort_array(collect_list(struct("rank", "term")))
    return (
        top_terms(terms, count, models)
        .groupBy(*models, "topic")
        .agg(first("topic_mass").alias("topic_mass"), ranked.term.alias("top_terms"))
    )


def top_documents(weights_df: DataFrame, count: int = 20) -> DataFrame:
    """Return each topic's top documents as ``(topic, rank, doc_id, weight)``; lower ids win ties."""
    order = [round_for_ranking(col("weight")).desc(), "doc_id"]
    ranked = top_per_group(
        by_topic(filter_scorable(weights_df), "doc_id"), ["topic"], order, count
    )
    return ranked.select("topic", "rank", "doc_id", "weight")


def distinctive_terms(weights_df: DataFrame, k: int, count: int = 20) -> DataFrame:
    """Return the terms that best distinguish each dominant topic's documents from the corpus.

    ``weights_df`` must also have ``tokens``, which may include out-of-vocabulary terms. The score is
    ``p * ln(p / q)``, where ``p`` is the fraction of the topic's documents containing the term and
    ``q`` is the fraction of all documents containing it.
    """
    # Append a null sentinel term to every document so the same aggregation yields document counts.
    doc_terms = filter_scorable(weights_df).select(
        dominant_topic(col("weights")).alias("topic"),
        array_append(distinct_tokens(col("tokens")), lit(None).cast("string")).alias(
            "terms"
        ),
    )
    topic_counts = array_from_template("count_if(topic = {})", range(k))
    counts = materialize(
        doc_terms.select("topic", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(topic_counts.alias("by_topic"), F.count("*").alias("n_all"))
    )
    totals_row = counts.filter(isnull("term")).first()
    topic_sizes = totals_row.by_topic if totals_row else [0] * k
    pairs = counts.dropna(subset="term").select(
        "term", "n_all", posexplode("by_topic").alias("topic", "n_topic")
    )
    n_topic = col("n_topic")
    topic_size = array_from_template("{}L", topic_sizes)[col("topic")]
    n_all = col("n_all")
    corpus_size = sum(topic_sizes)
    decimal_type = "decimal(19, 0)"
    scored = pairs.filter(
        n_topic.cast(decimal_type) * corpus_size > n_all.cast(decimal_type) * topic_size
    ).withColumn(
        "score",
        n_topic / topic_size * log(n_topic / topic_size / (n_all / corpus_size)),
    )
    ranked = top_per_group(
        scored, ["topic"], [round_for_ranking(col("score")).desc(), "term"], count
    )
    return ranked.select("topic", "rank", "term", "n_topic", "n_all", "score")


def _explode_topic_terms(terms: DataFrame, models: Sequence[str]) -> DataFrame:
    """Explode term masses and add ``_topic``, a null-safe struct join key of model and topic."""
    return term_masses(terms).withColumn("_topic", struct(*models, "topic"))


def _topic_masses(masses: DataFrame) -> DataFrame:
    return masses.groupBy("_topic").agg(F.sum("mass").alias("topic_mass"))


def _with_weight(masses: DataFrame) -> DataFrame:
    return masses.withColumn("weight", try_divide("mass", "topic_mass")).drop("_topic")
