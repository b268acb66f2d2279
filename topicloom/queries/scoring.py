"""Queries that score documents with saved models and describe their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions.mixtures import indexed_topics, sorted_topics, top_topics
from topicloom.lda.inference import assign_terms, fold_in, infer_mixtures
from topicloom.operators import shares, topics
from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.neighbours import find_similar_documents
from topicloom.operators.topic_search import TopicArchive
from topicloom.plans.prediction import predict_texts
from topicloom.runtime.batches import spread
from topicloom.runtime.storage import scratch_path
from topicloom.sources.corpus_store import PUT
from topicloom.sources.tables import ONLINE_MODEL, Tables

TOPICS_PER_DOCUMENT = 3


def doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topic mixtures with the current model, returning one row per document and topic."""
    tables = Tables(spark, data_dir)
    return topics.by_topic(
        infer_mixtures(tables.token_lists(), tables.model()), "doc_id"
    )


def indexed_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mixture as one row of ``(weight, topic)`` pairs in topic order."""
    tables = Tables(spark, data_dir)
    mixtures = infer_mixtures(tables.token_lists(), tables.model())
    return mixtures.select("doc_id", indexed_topics(col("weights")).alias("topics"))


def fold_in_doc_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unsmoothed (prior-free) topic weights with the topics held fixed."""
    tables = Tables(spark, data_dir)
    weights = topics.by_topic(
        fold_in(tables.token_lists(), tables.model()), "doc_id", "n_known"
    )
    return weights.select("doc_id", "topic", "n_known", "weight")


def sorted_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each document's topics under the online model by descending and ascending weight."""
    tables = Tables(spark, data_dir)
    weights = col("weights")
    mixtures = infer_mixtures(
        tables.token_lists(), tables.model(ONLINE_MODEL)
    ).withColumn("ascending", sorted_topics(weights, descending=False).topic)
    return topics.explode_ranked_topics(
        mixtures, sorted_topics(weights), "doc_id", "ascending"
    ).selectExpr(
        "doc_id",
        "topic",
        "weight",
        "rank AS rank_desc",
        "int(array_position(ascending, topic)) AS rank_asc",
    )


def predict_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job on raw articles and return ranked topics, each with its top term."""
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "prediction")
    mixtures, topic_words = predict_texts(
        tables.model(), tables.texts(), tables.analyzer, output, True
    )
    top_terms = topic_words.filter("rank = 1").select(
        "topic", col("term").alias("lead_term")
    )
    ranked = topics.explode_ranked_topics(mixtures, col("topics"), "doc_id", "n_known")
    return ranked.join(broadcast_if_small(top_terms), "topic").select(
        "doc_id", "topic", "rank", "weight", "n_known", "lead_term"
    )


def topic_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's full topic-term matrix, both raw and normalized per topic."""
    cells = topics.topic_terms(
        Tables(spark, data_dir).read("model_terms"), ["model_name"]
    )
    return cells.select("model_name", "topic", "term_index", "term", "mass", "weight")


def top_terms_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by weight for each topic of each saved model."""
    top_terms = topics.top_terms(
        Tables(spark, data_dir).model_terms(), models=["model_name"]
    )
    return top_terms.select("model_name", "topic", "rank", "term", "weight")


def top_docs_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by weight for each topic."""
    tables = Tables(spark, data_dir)
    return topics.top_documents(fold_in(tables.token_lists(), tables.model()))


def search_archive_by_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-scoring documents for the topic mixture of each put event in the feed."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "archive")
    model = tables.model()
    index = TopicArchive.build(
        fold_in(tables.token_lists(), model), model.settings.k, path
    )
    put_events = (
        tables.read("article_feed").filter(col("op") == PUT).select("event_id", "text")
    )
    key = ["event_id"]
    queries = tables.analyzer.analyze(spread(put_events, *key).dropDuplicates(key), key)
    return index.search(fold_in(queries, model, key), key="event_id")


def top_topics_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three topics for each document with at least one in-vocabulary term."""
    tables = Tables(spark, data_dir)
    top_topics_col = top_topics(col("weights"), TOPICS_PER_DOCUMENT)
    return topics.explode_ranked_topics(
        fold_in(tables.token_lists(), tables.model()), top_topics_col, "doc_id"
    )


def term_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each term in each document to its most likely topic."""
    tables = Tables(spark, data_dir)
    return assign_terms(tables.token_lists(), tables.model())


def distinctive_terms_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms that best distinguish each topic's documents from the rest."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    documents = tables.token_lists().withColumn("kept", col("tokens"))
    scored_docs = fold_in(documents, model).withColumnRenamed("kept", "tokens")
    return topics.distinctive_terms(scored_docs, model.settings.k)


def topic_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly share of documents and its month-over-month growth."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    return shares.topic_trends(
        fold_in(tables.token_lists("published_at"), model), model.settings.k
    )


def topic_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic shares of each publisher's raw articles with those of the whole corpus."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    scored_docs = fold_in(tables.analyzed_articles("source"), model)
    return shares.topic_profiles(scored_docs, model.settings.k)


def topic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise topic correlations across documents."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    return shares.topic_correlations(
        fold_in(tables.token_lists(), model), model.settings.k
    )


def similar_docs_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per document by topic mixture (about 95% recall)."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    return find_similar_documents(
        fold_in(tables.token_lists(), model), model.settings.k, recall=0.95
    )
