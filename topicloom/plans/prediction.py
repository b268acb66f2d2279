"""Prediction job: infer topic mixtures for new documents and list the top terms per topic."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_except,
    col,
    collect_list,
    lit,
    transform,
    when,
)

from topicloom.functions.mixtures import indexed_topics, sorted_topics
from topicloom.lda.inference import infer_mixtures
from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.persistence import load_model
from topicloom.operators.analysis import Analyzer
from topicloom.operators.terms import DOC_KEY
from topicloom.operators.vocabulary import vectorize
from topicloom.plans.training_jobs import analyze_folder
from topicloom.runtime.versions import VersionedFolder
from topicloom.sources.count_matrix import scan_count_matrix
from topicloom.sources.folders import Folder
from topicloom.sources.text_files import read_lines

WORDS_PER_TOPIC = 20


class Prediction(NamedTuple):
    """Prediction output. ``mixtures`` has ``n_known`` and ``topics``, an array of ``(weight, topic)``
    pairs, for each document. ``topic_words`` has columns ``(topic, rank, term, weight)``.
    """

    mixtures: DataFrame
    topic_words: DataFrame


def predict(
    model: TopicModel,
    documents: DataFrame,
    sort: bool = False,
    key: Sequence[str] = DOC_KEY,
) -> Prediction:
    """Score token lists or vectors. If ``sort`` is set, order topics by descending weight."""
    topic_pairs = (sorted_topics if sort else indexed_topics)(col("weights"))
    return Prediction(
        infer_mixtures(documents, model, key)
        .withColumn("topics", topic_pairs)
        .drop("weights"),
        model.top_terms(WORDS_PER_TOPIC),
    )


def predict_texts(
    model: TopicModel,
    texts: DataFrame | Folder | str,
    analyzer: Analyzer,
    output: str,
    sort: bool = False,
    *,
    key: Sequence[str] = DOC_KEY,
    keep_words: bool = False,
) -> Prediction:
    """Analyze and score the ``text`` column, and publish the results to ``<output>/prediction``.

    Rows must be unique by ``key``. For folder input, the mixtures also include each file's ``path``
    and ``charset``, and undecodable files go to ``<output>/quarantine``. If ``keep_words`` is set,
    the mixtures include the analyzed tokens in a ``words`` column.
    """
    if isinstance(texts, DataFrame):
        documents = analyzer.analyze(texts, key)
    else:
        documents, _ = analyze_folder(model.matrix.spark, texts, analyzer, output)
    if keep_words:
        documents = documents.withColumn("words", col("tokens"))
    if not analyzer.distinct:
        documents = vectorize(documents, model.vocabulary, binary=False)
    return _publish(predict(model, documents, sort, key), output)


def predict_with_saved_analysis(
    model_path: str,
    texts: DataFrame,
    output: str,
    sort: bool = False,
    **options: object,
) -> Prediction:
    """Run :func:`predict_texts` with a saved model and the analyzer it was trained with.

    Nothing is fitted on the input, so a text's score does not depend on the rest of the batch.
    """
    model = _load_model_with_analyzer(texts.sparkSession, model_path)
    return predict_texts(model, texts, model.analyzer, output, sort, **options)


def predict_folder(
    spark: SparkSession,
    model_path: str,
    folder: Folder | str,
    output: str,
    sort: bool = False,
) -> Prediction:
    """Like :func:`predict_with_saved_analysis`, but for a folder of files in any encoding."""
    model = _load_model_with_analyzer(spark, model_path)
    return predict_texts(model, folder, model.analyzer, output, sort)


def predict_matrix(
    spark: SparkSession,
    model_path: str,
    lines: DataFrame | Folder | str,
    output: str,
    sort: bool = False,
) -> Prediction:
    """Score a count matrix, from a DataFrame of lines or text files, with a saved matrix model.

    Both output tables are published to ``<output>/prediction``. Lines that are malformed or whose
    column count does not match the model go to ``<output>/quarantine``. Columns with zero mass in
    the model are ignored.
    """
    model = load_model(spark, model_path)
    lines_df = lines if isinstance(lines, DataFrame) else read_lines(spark, lines)
    parsed = scan_count_matrix(lines_df, f"{output}/quarantine", model.matrix.size)
    # Safe to collect to the driver: the list is no longer than one matrix row.
    zero_mass_ids = (
        model.terms.filter("array_max(mass) = 0")
        .agg(collect_list("term_id"))
        .first()[0]
    )
    positive_ids = transform("counts", lambda count, i: when(count > 0, i))
    indices = array_except(
        array_compact(positive_ids), lit(zero_mass_ids).cast("array<int>")
    )
    vectors = (
        parsed.dropna(subset="doc_id")
        .select("doc_id", "file_name", "line_no", "counts", indices.alias("indices"))
        .withColumn("counts", transform("indices", lambda i: col("counts")[i]))
    )
    return _publish(predict(model, vectors, sort), output)


def _load_model_with_analyzer(spark: SparkSession, model_folder: str) -> TopicModel:
    model = load_model(spark, model_folder)
    if model.analyzer is None:
        raise ModelError(
            f"the model in {model_folder} was saved without its text analysis"
        )
    return model


def _publish(prediction: Prediction, output: str) -> Prediction:
    folder = VersionedFolder(prediction.mixtures.sparkSession, f"{output}/prediction")
    with folder.publish() as version:
        for name, df in prediction._asdict().items():
            version.write_table(df, name)
    return Prediction(*map(version.table, Prediction._fields))
