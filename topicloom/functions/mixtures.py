"""Expressions over a document's topic weights, stored as an array indexed by topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

RANKING_DECIMALS = 9


def round_for_ranking(value: Column) -> Column:
    """Return a scaled, rounded sort key that ignores floating-point noise from summation order."""
    return rint(value * 10.0**RANKING_DECIMALS)


def indexed_topics(weights: Column) -> Column:
    """Return ``(weight, topic)`` pairs in topic order."""
    return transform(weights, _weight_topic_struct)


def sorted_topics(
    weights: Column, descending: bool = True, exact: bool = True
) -> Column:
    """Return ``(weight, topic)`` pairs sorted by weight, always breaking ties by ascending topic.

    If ``exact`` is false, weights that are equal when rounded to nine decimals count as a tie.
    """

    def add_sort_key(weight: Column, topic: Column) -> Column:
        key = weight if exact else round_for_ranking(weight)
        return struct(
            (-key if descending else key).alias("key"),
            topic.alias("topic"),
            weight.alias("weight"),
        )

    sorted_entries = sort_array(transform(weights, add_sort_key))
    return transform(
        sorted_entries, lambda entry: _weight_topic_struct(entry.weight, entry.topic)
    )


def top_topics(weights: Column, count: int) -> Column:
    """Return the top ``(weight, topic)`` pairs, or an empty array if all weights are zero."""
    ranked_topics = sorted_topics(weights, exact=False)
    return F.slice(ranked_topics, 1, when(array_max(weights) > 0, count).otherwise(0))


def dominant_topic(weights: Column) -> Column:
    """Return the topic with the highest weight, or -1 if all weights are zero."""
    return coalesce(get(top_topics(weights, 1), 0).topic, lit(-1))


def _weight_topic_struct(weight: Column, topic: Column) -> Column:
    return struct(weight.alias("weight"), topic.alias("topic"))
