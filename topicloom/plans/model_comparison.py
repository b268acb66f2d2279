"""Compare models by marginal likelihood on one corpus, across optimizers, sizes and vocabularies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from topicloom.lda.marginal import Sampling, marginal_likelihoods
from topicloom.lda.model import TopicModel
from topicloom.operators.joins import union_all, union_named
from topicloom.operators.ordering import add_global_row_number
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder


class Comparison(NamedTuple):
    """Per-document and per-model comparison results.

    ``documents`` has ``(model_name, doc_id, n_terms, log_likelihood, standard_error)``.
    ``totals`` has one aggregate row per model, including the per-term ``avg_log_likelihood``.
    """

    documents: DataFrame
    totals: DataFrame


def compare_models(
    models: Mapping[str, TopicModel],
    documents: DataFrame,
    output: str,
    sampling: Sampling = Sampling(),
) -> Comparison:
    """Score ``(doc_id, tokens)`` with each model and publish the results to ``<output>/comparison``.

    Only terms in the common vocabulary are scored, and each model's topics are renormalized over
    it, so a smaller vocabulary gives no advantage.
    """
    if not models:
        raise ValueError("there is no model to compare")
    vocabulary = common_vocabulary(models)
    tokens = documents.select("doc_id", "tokens")
    if vocabulary.isEmpty():
        zero_exprs = ["0 AS n_terms", "0D AS log_likelihood", "0D AS standard_error"]
        scores_by_model = dict.fromkeys(
            models, tokens.selectExpr("doc_id", *zero_exprs)
        )
    else:
        scores_by_model = {
            name: marginal_likelihoods(
                tokens, _restrict_to_vocabulary(model, vocabulary), sampling
            )
            for name, model in models.items()
        }
    folder = VersionedFolder(documents.sparkSession, f"{output}/comparison")
    with folder.publish(sampling=asdict(sampling)) as version:
        scores = union_named(scores_by_model, "model_name").withColumnRenamed(
            "n_known", "n_terms"
        )
        version.write_table(scores, "documents")
        version.write_table(_totals(version.table("documents")), "totals")
    return Comparison(*map(version.table, Comparison._fields))


def common_vocabulary(models: Mapping[str, TopicModel]) -> DataFrame:
    """Intersect the models' vocabularies into ``(term_id, term)``, keeping frequent terms first."""
    shared_terms = (
        union_all(model.vocabulary for model in models.values())
        .groupBy("term")
        .agg(count("*").alias("n_models"), F.min("term_id").alias("first_id"))
        .filter(col("n_models") == len(models))
    )
    return add_global_row_number(
        shared_terms, ["first_id", "term"], "term_id"
    ).selectExpr("int(term_id)", "term")


def _restrict_to_vocabulary(model: TopicModel, vocabulary: DataFrame) -> TopicModel:
    terms = vocabulary.join(model.terms.select("term", "mass"), "term")
    return TopicModel.from_terms(model.settings, materialize(terms))


def _totals(scores: DataFrame) -> DataFrame:
    totals = scores.groupBy("model_name").agg(
        F.sum("n_terms").alias("n_terms"),
        F.sum("log_likelihood").alias("log_likelihood"),
        sqrt(F.sum(F.pow("standard_error", 2))).alias("standard_error"),
    )
    return totals.withColumn(
        "avg_log_likelihood", try_divide("log_likelihood", "n_terms")
    )
