"""Queries that write models and reports to storage and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from topicloom.functions.arrays import array_from_template
from topicloom.functions.mixtures import top_topics
from topicloom.lda import persistence
from topicloom.lda.inference import fold_in, infer_mixtures
from topicloom.lda.model import TopicModel
from topicloom.lda.training import fold_in_documents
from topicloom.operators.joins import union_named
from topicloom.operators.topics import filter_scorable
from topicloom.queries.scoring import TOPICS_PER_DOCUMENT
from topicloom.runtime.storage import scratch_path
from topicloom.sources import reports
from topicloom.sources.tables import CURRENT_MODEL, LEGACY_MODEL, Tables


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model in compact form and return the reloaded matrix, vocabulary and settings."""
    cells = {
        name: model.cells()
        for name, model in _round_trip_models(spark, data_dir).items()
    }
    columns = [
        "term_id AS term_index",
        "topic",
        "term",
        "mass",
        "optimizer",
        "k",
        "alpha",
        "beta",
    ]
    return union_named(cells, "model_name").selectExpr("model_name", *columns)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each model from its directory and report each topic's mean weight over the corpus."""
    documents = Tables(spark, data_dir).token_lists()

    def summarize_model(model: TopicModel) -> DataFrame:
        settings = model.settings
        means = filter_scorable(infer_mixtures(documents, model)).agg(
            count("*").alias("n_docs"),
            array_from_template("avg(weights[{}])", range(settings.k)).alias("means"),
        )
        return means.selectExpr(
            "n_docs", "posexplode(means) AS (topic, mean_weight)"
        ).select(
            "topic",
            lit(settings.optimizer).alias("optimizer"),
            lit(settings.k).alias("k"),
            lit(model.matrix.size).alias("vocabulary_size"),
            "n_docs",
            "mean_weight",
        )

    models = _round_trip_models(spark, data_dir)
    return union_named(
        {name: summarize_model(model) for name, model in models.items()}, "model_name"
    )


def save_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a full save of the legacy model with the current model, and read it back.

    Term rows contain topic masses and document frequencies. Document rows contain topic counts and
    the number of terms.
    """
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "full-model")
    documents = tables.token_lists()
    for name in (LEGACY_MODEL, CURRENT_MODEL):
        persistence.save_model(
            fold_in_documents(tables.model(name), documents), path, full=True
        )
    model = persistence.load_model(spark, path)

    doc_freqs = (
        model.documents.select(explode("indices").alias("term_id"))
        .groupBy("term_id")
        .count()
    )
    term_rows = model.terms.join(doc_freqs, "term_id", "left").selectExpr(
        "bigint(term_id) AS id", "mass AS amounts", "coalesce(count, 0) AS n_links"
    )
    doc_rows = model.documents.selectExpr(
        "doc_id AS id", "topic_counts AS amounts", "bigint(size(indices)) AS n_links"
    )
    return union_named({"term": term_rows, "doc": doc_rows}, "kind").selectExpr(
        "kind", "id", "posexplode(amounts) AS (topic, amount)", "n_links"
    )


def write_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of each topic's top terms and documents, and return its lines."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "report")
    model = tables.model()
    reports.write_topic_report(model, fold_in(tables.token_lists(), model), path)
    return reports.read_topic_report(spark, path)


def write_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document topics in the ``full`` and ``top`` text formats and return the parsed lines."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "doc-topics")
    model = tables.model()
    documents = tables.token_lists()
    top_topics_col = top_topics(col("weights"), TOPICS_PER_DOCUMENT)
    doc_topics = fold_in(documents, model).withColumn("topics", top_topics_col)
    reports.write_mixture_lines(infer_mixtures(documents, model), f"{path}/full")
    reports.write_top_topic_lines(doc_topics, f"{path}/top")
    results_by_format = {
        "full": reports.read_mixture_lines(spark, f"{path}/full"),
        "top": reports.read_top_topic_lines(spark, f"{path}/top"),
    }
    return union_named(results_by_format, "format")


def _round_trip_models(spark: SparkSession, data_dir: str) -> dict[str, TopicModel]:
    """Save each model to its own directory and reload it from that directory alone."""
    models = {}
    for name, model in Tables(spark, data_dir).models().items():
        path = scratch_path(spark, "model")
        persistence.save_model(model, path)
        models[name] = persistence.load_model(spark, path)
    return models
