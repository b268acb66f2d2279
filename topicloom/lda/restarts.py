"""Selecting the best of several random restarts for each group of documents.

Expectation-maximisation sometimes converges to a local optimum that merges two subjects into one
topic and puts common words in another. Such a fit can be detected by its clearly lower likelihood.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, min_by, struct, transform

from topicloom.functions.arrays import array_from_template
from topicloom.functions.tokens import distinct_tokens
from topicloom.lda.bags import PaddedBatch
from topicloom.lda.em import GROUP_COLUMN
from topicloom.lda.grouped import train_per_group
from topicloom.lda.inference import topic_probabilities
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import LdaSettings
from topicloom.operators.joins import lookup_join, union_all
from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.vocabulary import number_terms
from topicloom.runtime.batches import Columns
from topicloom.runtime.storage import materialize


def train_best_per_group(
    documents: DataFrame, group_col: str, settings: LdaSettings, starts: int
) -> DataFrame:
    """Run :func:`train_per_group` ``starts`` times and keep each group's highest-likelihood fit.

    Seeds increment from ``settings.seed``, and ties go to the earliest start.
    """
    if starts < 1:
        raise ValueError("starts must be positive")
    first_fit = train_per_group(documents, group_col, settings)
    if starts == 1 or (first_fit := materialize(first_fit)).isEmpty():
        return first_fit
    configs = (
        replace(settings, seed=settings.seed + start) for start in range(1, starts)
    )
    fits = [
        first_fit,
        *(materialize(train_per_group(documents, group_col, cfg)) for cfg in configs),
    ]

    def union_starts(tables: list[DataFrame]) -> DataFrame:
        numbered = [
            table.withColumn("_start", lit(n)) for n, table in enumerate(tables)
        ]
        return union_all(numbered).withColumn("_key", struct(group_col))

    scores = union_starts(
        [group_likelihoods(documents, fit, group_col, settings) for fit in fits]
    )
    sort_key = struct(-F.round("log_likelihood", 6), "_start")
    best = materialize(
        scores.groupBy("_key").agg(min_by("_start", sort_key).alias("_best"))
    )
    joined = lookup_join(union_starts(fits), best, "_key", spread_by=["term"])
    return joined.filter("_start = _best").select(*first_fit.columns)


def group_likelihoods(
    documents: DataFrame, terms: DataFrame, group_col: str, settings: LdaSettings
) -> DataFrame:
    """Compute each group's ``log_likelihood`` under its model in ``terms(group, term, n, mass)``.

    Terms are prefixed with their group ID, so one pass over the documents scores all groups.
    """
    keyed = terms.withColumn("_key", struct(group_col))
    alpha = np.array(settings.alpha)
    smoothed = f"(mass[{{0}}] + {settings.beta - 1!r}D)"
    topics = range(settings.k)
    totals = keyed.groupBy("_key").agg(
        array_from_template(f"sum{smoothed}", topics).alias("totals")
    )
    groups = add_global_row_number(totals, ["_key"], GROUP_COLUMN)
    probabilities = lookup_join(keyed, groups, "_key", spread_by=["term"]).select(
        concat_ws(":", GROUP_COLUMN, "term").alias("term"),
        "n",
        array_from_template(f"{smoothed} / totals[{{0}}]", topics).alias("mass"),
    )
    model = TopicModel.from_terms(settings, number_terms(probabilities))

    def score_batch(batch: PaddedBatch) -> Columns:
        term_probabilities = batch.norms(topic_probabilities(batch, alpha))
        return {
            "log_likelihood": (batch.counts * np.log(term_probabilities)).sum(axis=1)
        }

    keyed_docs = documents.select("doc_id", struct(group_col).alias("_key"), "tokens")
    with_group_id = lookup_join(
        keyed_docs, groups.drop("totals"), "_key", spread_by=["doc_id"]
    )
    tokens = distinct_tokens(col("tokens"))
    prefixed = transform(tokens, lambda token: concat_ws(":", col(GROUP_COLUMN), token))
    prefixed_docs = with_group_id.select("doc_id", "_key.*", prefixed.alias("tokens"))
    scored = model.score(
        prefixed_docs, np.asarray, score_batch, "log_likelihood double"
    )
    return scored.groupBy(group_col).agg(
        F.sum("log_likelihood").alias("log_likelihood")
    )
