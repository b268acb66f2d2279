"""Corpus statistics from mergeable sketches, using one scan and a fixed-size shuffle per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from topicloom.functions.tokens import distinct_tokens, is_stop_word
from topicloom.operators.terms import explode_terms

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of all occurrences.
_COUNTER_FACTOR = 3.5
# Frequent-items sketches are large, so pre-aggregate into this many buckets before the final merge.
_MERGE_BUCKETS = 256


def approx_vocabulary_size(
    documents: DataFrame, group_col: str = "source"
) -> DataFrame:
    """Count documents and tokens exactly and estimate distinct terms, per group and overall."""
    tokens = documents.select(
        group_col, posexplode_outer("tokens").alias("position", "term")
    )
    # Hash terms first because the sketch ignores empty strings.
    term_hash = when(col("term").isNotNull(), xxhash64("term"))
    group_stats = tokens.groupBy(group_col).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_docs"),
        count("term").alias("n_tokens"),
        hll_sketch_agg(term_hash, _REGISTER_BITS).alias("terms"),
    )
    return _aggregate_with_total(
        group_stats,
        group_col,
        coalesce(F.sum("n_docs"), lit(0)).alias("n_docs"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("terms")).alias("approx_terms"),
    )


def approx_frequent_terms(
    documents: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return terms with at least ``min_share`` of all occurrences, excluding built-in stop words.

    Counts are never underestimated and are overestimated by at most ``max_error * n_total``. There
    are therefore no false negatives, and no term below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and below min_share")
    max_terms = math.ceil(1 / (min_share - max_error))
    n_counters = max(max_terms, math.ceil(_COUNTER_FACTOR / max_error))
    sketch = expr(f"approx_top_k_accumulate(term, {n_counters})")
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_terms})"
    return (
        explode_terms(documents, "tokens")
        .filter(~is_stop_word(col("term")))
        .groupBy(spark_partition_id() % _MERGE_BUCKETS)
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("n").alias("n_total"))
        .selectExpr("inline(top) AS (term, approx_n)", "n_total")
        .filter(f"approx_n >= {min_share}BD * n_total")
    )


def approx_length_quantiles(
    documents: DataFrame, group_col: str = "source"
) -> DataFrame:
    """Estimate the p50, p90 and p99 of distinct tokens per document, per group and overall."""
    lengths = documents.select(
        group_col, size(distinct_tokens(col("tokens"))).alias("length")
    )
    quantiles = percentile_approx("length", [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return _aggregate_with_total(
        lengths,
        group_col,
        count("length").alias("n_docs"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        F.max("length").alias("max_length"),
    )


def _aggregate_with_total(
    df: DataFrame, group_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate per group and overall, setting ``scope`` to the group column's name or ``all``.

    A placeholder row of nulls, which the aggregates ignore, ensures an ``all`` row for empty input.
    """
    scoped = df.withColumn("scope", explode(lit([group_col, "all"]))).withColumn(
        group_col, when(col("scope") == group_col, col(group_col))
    )
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("scope")
    )
    with_placeholder = scoped.unionByName(placeholder, allowMissingColumns=True)
    return with_placeholder.groupBy("scope", group_col).agg(*agg_exprs)
