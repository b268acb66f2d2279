"""Topic alignment across models with independent topic ids and vocabularies."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from topicloom.functions.arrays import array_from_template, array_sum
from topicloom.functions.mixtures import round_for_ranking
from topicloom.operators.joins import lookup_join
from topicloom.operators.topics import top_term_lists
from topicloom.runtime.limits import collect_listing
from topicloom.runtime.storage import materialize

MIN_LINK_SIMILARITY = 0.3

_SIMILARITY_SQL = (
    "least(coalesce(try_divide(product, sqrt(total_a * total_b)), 0), 1) AS similarity"
)


def align_topics(model_terms: DataFrame) -> DataFrame:
    """Compute pairwise topic ``similarity`` across models and flag each topic's best matches.

    Similarity is the Bhattacharyya coefficient: the sum over terms of ``sqrt(weight_a * weight_b)``.
    Each term is pivoted into one row holding the square roots of its masses in all models, so a
    single aggregation computes all pairwise dot products.
    """
    model_sizes = model_terms.groupBy("model_name").agg(F.max(size("mass")))
    k_by_model = dict(sorted(collect_listing(model_sizes, "models")))
    *offsets, n_topics = accumulate(k_by_model.values(), initial=0)
    masses = [
        coalesce(F.max(when(col("model_name") == name, col("mass"))), lit([0.0] * k))
        for name, k in k_by_model.items()
    ]
    sqrt_masses = transform(concat(*masses), lambda mass: sqrt(mass))
    model_index = size(F.filter(lit(offsets), lambda offset: offset <= col("a"))) - 1
    topics = materialize(
        model_terms.groupBy("term")
        .agg(sqrt_masses.alias("roots"))
        .select("roots", posexplode_outer("roots").alias("a", "root"))
        .groupBy("a")
        .agg(
            array_from_template("sum(root * roots[{}])", range(n_topics)).alias(
                "products"
            )
        )
        .withColumn("model", lit(list(k_by_model))[model_index])
        .withColumn("topic", col("a") - lit(offsets)[model_index])
    )
    left = topics.selectExpr(
        "model AS model_a",
        "topic AS topic_a",
        "products[a] AS total_a",
        "posexplode(products) AS (b, product)",
    )
    right = topics.selectExpr(
        "model AS model_b", "topic AS topic_b", "products[a] AS total_b", "a AS b"
    )
    pairs = left.join(right, "b").filter("model_a != model_b")
    match_window = Window.partitionBy("model_a", "topic_a", "model_b").orderBy(
        round_for_ranking(col("similarity")).desc(), "topic_b"
    )
    return pairs.selectExpr(
        "model_a", "topic_a", "model_b", "topic_b", _SIMILARITY_SQL
    ).withColumn("is_best", row_number().over(match_window) == 1)


def match_term_lists(
    topics: DataFrame, model_col: str, target_model_col: str
) -> DataFrame:
    """Match each topic by ``top_terms`` against the model named in ``target_model_col``.

    Adds ``match_topic``, the topic with the highest ``jaccard`` similarity (lowest id on ties).
    """
    candidates = topics.groupBy(col(model_col).alias(target_model_col)).agg(
        collect_list(struct("topic", "top_terms")).alias("candidates")
    )
    overlap_sql = "size(array_intersect(top_terms, c.top_terms))"
    jaccard_sql = f"{overlap_sql} / size(array_union(top_terms, c.top_terms))"
    best_match_sql = f"array_max(transform(candidates, c -> struct({jaccard_sql} AS jaccard, -c.topic AS low)))"
    matched = topics.join(candidates, target_model_col).withColumn(
        "best", expr(best_match_sql)
    )
    return matched.selectExpr(
        *topics.columns, "-best.low AS match_topic", "best.jaccard"
    )


def topic_lineage(
    terms: DataFrame,
    k: int,
    min_similarity: float = MIN_LINK_SIMILARITY,
    n_terms: int = 10,
) -> DataFrame:
    """Track topic lineage across a series of models, given as ``(period, term, mass)`` rows.

    Periods are consecutive integers. Topics in adjacent periods are linked if their similarity is
    at least ``min_similarity``. The metric is the cosine similarity of term weights in excess of
    each period's overall term frequencies, so words common to all topics do not create links.

    A topic's ``origin`` is ``born`` if it has no parent, ``merged`` if it has several, ``split`` if
    its only parent has other children, and ``continued`` otherwise. Likewise, its ``fate`` is
    ``died``, ``split``, ``merged`` or ``continued``. Each is null if the corresponding adjacent
    period has no model.
    """
    topics = top_term_lists(terms, n_terms, ["period"])
    pairs = _consecutive_similarities(terms, k)
    is_linked = col("similarity") >= min_similarity
    pairs = materialize(
        pairs.withColumns(
            {
                "children": count_if(is_linked).over(
                    Window.partitionBy("period", "topic_a")
                ),
                "parents": count_if(is_linked).over(
                    Window.partitionBy("period", "topic_b")
                ),
            }
        )
    )

    def aggregate_links(
        period_sql: str,
        topic_col: str,
        other_col: str,
        degree_col: str,
        events: list[str],
    ) -> DataFrame:
        no_link_event, multi_link_event, shared_link_event = events
        event = (
            when(count_if(is_linked) == 0, no_link_event)
            .when(count_if(is_linked) > 1, multi_link_event)
            .when(F.max(when(is_linked, col(degree_col))) > 1, shared_link_event)
            .otherwise("continued")
        )
        linked_topics = sort_array(collect_list(when(is_linked, col(other_col))))
        return pairs.groupBy(expr(period_sql), topic_col).agg(
            event, linked_topics, F.max("similarity")
        )

    parent_links = aggregate_links(
        "period", "topic_b", "topic_a", "children", ["born", "merged", "split"]
    )
    child_links = aggregate_links(
        "period - 1", "topic_a", "topic_b", "parents", ["died", "split", "merged"]
    )
    join_keys = ["period", "topic"]
    share = col("topic_mass") / F.sum("topic_mass").over(Window.partitionBy("period"))
    return (
        topics.select(*join_keys, "top_terms", share.alias("share"))
        .join(
            parent_links.toDF(*join_keys, "origin", "parents", "parent_similarity"),
            join_keys,
            "left",
        )
        .join(
            child_links.toDF(*join_keys, "fate", "children", "child_similarity"),
            join_keys,
            "left",
        )
    )


def _consecutive_similarities(terms: DataFrame, k: int) -> DataFrame:
    """Compute the similarity of each ``topic_b`` to each ``topic_a`` of the previous period."""
    totals = terms.groupBy("period").agg(
        array_from_template("sum(mass[{}])", range(k)).alias("totals")
    )
    excess = array_from_template(
        "greatest(try_divide(mass[{0}], totals[{0}]) - overall, 0)", range(k)
    )
    excess_weights = materialize(
        lookup_join(terms, materialize(totals), "period", spread_by=["term"])
        .withColumn("overall", array_sum(col("mass")) / array_sum(col("totals")))
        .select("period", "term", excess.alias("excess"))
    )
    previous_weights = excess_weights.selectExpr(
        "period + 1 AS period", "term", "excess AS earlier"
    )
    dot_products = (
        excess_weights.join(previous_weights, ["period", "term"])
        .select("period", "excess", posexplode("earlier").alias("topic_a", "earlier"))
        .groupBy("period", "topic_a")
        .agg(
            array_from_template("sum(earlier * excess[{}])", range(k)).alias("products")
        )
    )
    squared_norms = excess_weights.groupBy("period").agg(
        array_from_template("sum(excess[{0}] * excess[{0}])", range(k)).alias("squares")
    )
    left = squared_norms.selectExpr(
        "period + 1 AS period", "posexplode(squares) AS (topic_a, total_a)"
    )
    right = squared_norms.selectExpr(
        "period", "posexplode(squares) AS (topic_b, total_b)"
    )
    return (
        left.join(dot_products, ["period", "topic_a"], "left")
        .withColumn("products", coalesce("products", lit([0.0] * k)))
        .select("*", posexplode("products").alias("topic_b", "product"))
        .join(right, ["period", "topic_b"])
        .selectExpr("period", "topic_a", "topic_b", _SIMILARITY_SQL)
    )
