"""Metrics for evaluating topic models against a corpus."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    size,
    try_divide,
    when,
)

from topicloom.functions.arrays import array_from_template
from topicloom.functions.mixtures import round_for_ranking, dominant_topic
from topicloom.operators.joins import lookup_join
from topicloom.operators.lookup import look_up_tokens
from topicloom.operators.ordering import top_per_group
from topicloom.operators.terms import DOC_KEY, explode_terms
from topicloom.operators.topics import filter_scorable, top_terms
from topicloom.runtime.limits import collect_listing
from topicloom.runtime.storage import materialize


def topic_coherence(
    documents: DataFrame, model_terms: DataFrame, n_terms: int = 10
) -> DataFrame:
    """Compute topic coherence from the co-occurrence of top terms (Mimno et al., EMNLP 2011).

    Each document is reduced to one bitmask per topic, marking the top terms it contains. Pairs are
    counted from the distinct masks, which avoids exploding them per document.
    """
    if not 2 <= n_terms <= 62:
        raise ValueError("coherence takes between 2 and 62 terms per topic")
    topic_key = ["model_name", "topic"]
    ranked = top_terms(model_terms, n_terms, ["model_name"])
    topic_terms = materialize(ranked.select(*topic_key, "rank", "term"))
    tokens = explode_terms(documents, "tokens", "doc_id")
    mask_counts = (
        lookup_join(tokens, topic_terms, "term", spread_by=DOC_KEY)
        .groupBy("doc_id", *topic_key)
        .agg(expr("bit_or(shiftleft(1L, rank))").alias("mask"))
        .groupBy(*topic_key, "mask")
        .count()
    )
    pairs = array_from_template(
        "struct({0[0]} AS a, {0[1]} AS b)", combinations(range(1, n_terms + 1), 2)
    )
    pair_scores = (
        mask_counts.select("*", inline(pairs))
        .filter("bit_get(mask, a) = 1")
        .groupBy(*topic_key, "a", col("b").alias("rank"))
        .agg(
            expr("ln((sum(count * bit_get(mask, b)) + 1) / sum(count))").alias("value")
        )
    )
    return (
        topic_terms.join(pair_scores, [*topic_key, "rank"], "left")
        .groupBy(*topic_key)
        .agg(
            F.count("value").cast("int").alias("n_pairs"),
            avg("value").alias("coherence"),
        )
    )


def section_agreement(doc_topics: DataFrame, label: str = "section") -> DataFrame:
    """Return one row of purity and normalised mutual information for dominant topics vs. labels."""
    topic = dominant_topic(col("weights")).alias("topic")
    contingency = (
        filter_scorable(doc_topics).dropna(subset=label).groupBy(topic, label).count()
    )
    group_counts = contingency.groupingSets(
        [["topic"], [label], ["topic", label]], "topic", label
    ).agg(F.sum("count").alias("n"), F.max("count").alias("commonest"))
    is_topic_marginal = isnull(label)
    is_label_marginal = isnull("topic")
    n_docs = F.sum(when(is_topic_marginal, col("n")))

    def entropy(condition: Column) -> Column:
        mean_log_size = F.sum(when(condition, col("n") * log("n"))) / n_docs
        return when(count_if(condition) > 1, log(n_docs) - mean_log_size).otherwise(0.0)

    entropy_sum = entropy(is_topic_marginal) + entropy(is_label_marginal)
    mutual_info = greatest(
        entropy_sum - entropy(~is_topic_marginal & ~is_label_marginal), lit(0.0)
    )
    return group_counts.agg(
        coalesce(n_docs, lit(0)).alias("n_docs"),
        (F.sum(when(is_topic_marginal, col("commonest"))) / n_docs).alias("purity"),
        try_divide(mutual_info, entropy_sum / 2).alias("nmi"),
    )


def vocabulary_coverage(
    documents: DataFrame, model_terms: DataFrame, period: str = "month"
) -> DataFrame:
    """Compute vocabulary coverage of the analysed ``tokens`` per model and period, in one pass."""
    model_rows = collect_listing(model_terms.select("model_name").distinct(), "models")
    model_names = lit(sorted(name for (name,) in model_rows)).cast("array<string>")
    model_indices = range(len(model_rows))
    model_index = array_position(model_names, col("model_name")) - 1
    models_by_term = materialize(
        model_terms.groupBy("term").agg(collect_set(model_index).alias("hits"))
    )
    with_lengths = documents.select(
        "doc_id", period, "tokens", size("tokens").alias("n_terms")
    )
    per_document = (
        look_up_tokens(with_lengths, models_by_term)
        .withColumn("hits", flatten("hits"))
        .withColumn(
            "known",
            array_from_template(
                "size(hits) - size(array_remove(hits, {}))", model_indices
            ),
        )
    )
    model_stats_template = (
        "struct(sum(known[{0}]) AS n_known, count_if(known[{0}] = 0) AS n_unscorable)"
    )
    per_period = per_document.groupBy(period).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_terms").alias("n_terms"),
        array_from_template(model_stats_template, model_indices).alias("models"),
    )
    return per_period.select("*", posexplode("models").alias("number", "model")).select(
        model_names[col("number")].alias("model_name"),
        period,
        "n_docs",
        "n_terms",
        "model.n_known",
        try_divide("model.n_known", "n_terms").alias("coverage"),
        "model.n_unscorable",
    )


def lowest_likelihood_documents(
    likelihoods: DataFrame, group: str = "source", count: int = 5, min_known: int = 10
) -> DataFrame:
    """Return each group's documents with the lowest ``log_likelihood`` per known term.

    Documents with fewer than ``min_known`` known terms are excluded.
    """
    scores = likelihoods.filter(col("n_known") >= max(min_known, 1)).select(
        "doc_id",
        group,
        "n_known",
        (col("log_likelihood") / col("n_known")).alias("fit"),
    )
    lowest_scores = top_per_group(
        scores, [group], [round_for_ranking(col("fit")), "doc_id"], count
    )
    return lowest_scores.select("doc_id", group, "rank", "n_known", "fit")


def assignment_shift(documents: DataFrame) -> DataFrame:
    """Count documents per ``(old_topic, new_topic)`` pair, with their share of the old topic."""
    transitions = documents.groupBy("old_topic", "new_topic").agg(
        F.count("*").alias("n_docs")
    )
    old_topic_total = F.sum("n_docs").over(Window.partitionBy("old_topic"))
    return transitions.withColumn("share", col("n_docs") / old_topic_total)
