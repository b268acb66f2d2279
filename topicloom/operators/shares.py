"""Corpus-level statistics for ``k`` topics: monthly trends, source profiles and correlations.

Input rows must have a ``weights`` array. Documents with no in-vocabulary terms are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    to_date,
    trunc,
    try_divide,
    when,
)

from topicloom.functions.arrays import array_from_template
from topicloom.functions.mixtures import top_topics
from topicloom.operators.topics import filter_scorable
from topicloom.runtime.storage import materialize

# Weights of identical documents can differ by floating-point error; treat that as zero variance.
_VARIANCE_EPSILON = 1e-24


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timezone-naive timestamp to its month, regardless of the session time zone."""
    return trunc(to_date(timestamp), "month")


def topic_trends(
    doc_topics: DataFrame, k: int, timestamp_col: str = "published_at"
) -> DataFrame:
    """Return each topic's monthly mean weight and ``growth`` over the previous calendar month."""
    with_month = (
        filter_scorable(doc_topics)
        .withColumn("month", month_of(timestamp_col))
        .dropna(subset="month")
    )
    by_month = Window.partitionBy("topic").orderBy("month")
    is_consecutive = lag("month").over(by_month) == add_months("month", -1)
    growth = when(is_consecutive, try_divide("share", lag("share").over(by_month)))
    return _explode_topic_shares(_mean_weights(with_month, "month", k)).withColumn(
        "growth", growth
    )


def topic_profiles(
    doc_topics: DataFrame, k: int, group_col: str = "source"
) -> DataFrame:
    """Return each topic's mean weight per group and its ``lift`` over the corpus mean."""
    group_means = materialize(_mean_weights(filter_scorable(doc_topics), group_col, k))
    corpus_means = group_means.agg(
        array_from_template("sum(shares[{}] * n_docs) / sum(n_docs)", range(k))
    ).first()[0]
    corpus_share = lit(corpus_means).cast("array<double>")[col("topic")]
    return _explode_topic_shares(group_means).withColumn(
        "lift", try_divide("share", corpus_share)
    )


def topic_correlations(doc_topics: DataFrame, k: int) -> DataFrame:
    """Return each topic pair's weight correlation and how many documents rank it as the top two."""
    top_pair = sort_array(top_topics(col("weights"), 2).topic)
    with_top_pair = filter_scorable(doc_topics).select(
        "weights", top_pair.alias("leaders")
    )
    moments = (
        with_top_pair.select(
            "*", posexplode_outer("weights").alias("topic_a", "weight")
        )
        .groupBy("topic_a")
        .agg(
            array_from_template("covar_pop(weight, weights[{}])", range(k)).alias(
                "covariances"
            ),
            array_from_template("var_pop(weights[{}])", range(k)).alias("variances"),
            array_from_template(
                "count_if(leaders = array(topic_a, {}))", range(k)
            ).alias("led"),
        )
    )
    topics = doc_topics.sparkSession.range(k - 1, numPartitions=1).selectExpr(
        "int(id) AS topic_a"
    )
    pairs = topics.join(moments, "topic_a", "left").withColumn(
        "topic_b", explode(sequence(col("topic_a") + 1, lit(k - 1)))
    )
    return pairs.selectExpr(
        "topic_a",
        "topic_b",
        f"CASE WHEN least(variances[topic_a], variances[topic_b]) > {_VARIANCE_EPSILON}"
        " THEN covariances[topic_b] / sqrt(variances[topic_a] * variances[topic_b])"
        " END AS correlation",
        "coalesce(led[topic_b], 0) AS n_top_pair",
    )


def _mean_weights(doc_topics: DataFrame, group_col: str, k: int) -> DataFrame:
    shares = array_from_template("avg(weights[{}])", range(k)).alias("shares")
    return doc_topics.groupBy(group_col).agg(count("*").alias("n_docs"), shares)


def _explode_topic_shares(group_means: DataFrame) -> DataFrame:
    group_col = group_means.columns[0]
    shares = group_means.select(
        group_col, "n_docs", posexplode("shares").alias("topic", "share")
    )
    return shares.select(group_col, "topic", "n_docs", "share")
