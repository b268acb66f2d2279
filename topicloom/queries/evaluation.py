"""Queries that evaluate saved models on the corpus and compare them with each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnull, when, year

from topicloom.functions.mixtures import dominant_topic
from topicloom.lda import likelihood
from topicloom.lda.inference import fold_in
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import EM
from topicloom.operators import model_quality
from topicloom.operators.joins import union_named
from topicloom.operators.shares import month_of
from topicloom.operators.topic_matching import align_topics
from topicloom.plans.model_comparison import compare_models
from topicloom.runtime.storage import scratch_path
from topicloom.sources.tables import LEGACY_MODEL, ONLINE_MODEL, Tables


def em_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ``em`` model's corpus log-likelihood, in total and per document-term pair."""
    return _evaluate_em_models(Tables(spark, data_dir), likelihood.log_likelihood)


def em_log_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log prior of each ``em`` model's topics and inferred document mixtures."""
    return _evaluate_em_models(
        Tables(spark, data_dir),
        lambda documents, model: likelihood.log_prior(fold_in(documents, model), model),
    )


def topic_section_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each ``em`` model's dominant topics and the editorial sections."""
    return _evaluate_em_models(
        Tables(spark, data_dir),
        lambda documents, model: model_quality.section_agreement(
            fold_in(documents, model)
        ),
        "section",
    )


def log_likelihood_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online model's variational lower bound on the corpus log-likelihood."""
    tables = Tables(spark, data_dir)
    bound = likelihood.likelihood_bound(
        tables.token_lists(), tables.model(ONLINE_MODEL)
    )
    return union_named({ONLINE_MODEL: bound}, "model_name")


def log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online model's log perplexity, overall and by month, to reveal model drift."""
    tables = Tables(spark, data_dir)
    month = format_string("%04d-%02d", year("published_at"), F.month("published_at"))
    period = when(isnull("published_at"), "undated").otherwise(month)
    documents = (
        tables.token_lists("published_at")
        .withColumn("period", period)
        .drop("published_at")
    )
    return likelihood.log_perplexity_by_period(documents, tables.model(ONLINE_MODEL))


def doc_marginal_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document likelihoods under each saved model, comparable across both optimizers."""
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "model-comparison")
    comparison = compare_models(tables.models(), tables.token_lists(), output)
    return comparison.documents.drop("standard_error")


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved topic's coherence from the document co-occurrence of its top 10 terms."""
    tables = Tables(spark, data_dir)
    return model_quality.topic_coherence(
        tables.read("segmented_docs"), tables.model_terms()
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's vocabulary coverage of the articles by month."""
    tables = Tables(spark, data_dir)
    articles = tables.analyzed_articles("modified_at").withColumn(
        "month", month_of("modified_at")
    )
    return model_quality.vocabulary_coverage(articles, tables.model_terms())


def poorly_explained_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest-likelihood documents per source, which may indicate missing topics."""
    tables = Tables(spark, data_dir)
    likelihoods = likelihood.document_likelihoods(
        tables.token_lists("source"), tables.model()
    )
    return model_quality.lowest_likelihood_documents(likelihoods)


def align_model_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise topic similarity between different saved models and flag the best matches."""
    return align_topics(Tables(spark, data_dir).model_terms())


def model_assignment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how documents' dominant topics change from the legacy model to the current one."""
    tables = Tables(spark, data_dir)
    topic = dominant_topic(col("weights"))
    documents = tables.token_lists().withColumn("kept", col("tokens"))
    legacy_assignments = fold_in(documents, tables.model(LEGACY_MODEL)).select(
        "doc_id", topic.alias("old_topic"), col("kept").alias("tokens")
    )
    assignments = fold_in(legacy_assignments, tables.model()).withColumn(
        "new_topic", topic
    )
    return model_quality.assignment_shift(assignments)


def _evaluate_em_models(
    tables: Tables,
    metric_fn: Callable[[DataFrame, TopicModel], DataFrame],
    *columns: str,
) -> DataFrame:
    documents = tables.token_lists(*columns)
    results = {
        name: metric_fn(documents, model) for name, model in tables.models(EM).items()
    }
    return union_named(results, "model_name")
