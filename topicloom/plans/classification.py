"""Train a classifier on topic weights to predict editorial sections for unlabelled articles."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    isnull,
    lit,
    sqrt,
    to_date,
    transform,
    when,
)

from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder

EMPTY = "empty"
UNLABELLED = "unlabelled"
TRAIN = "train"
TEST = "test"


def classify_sections(weights_df: DataFrame, test_from: date, output: str) -> DataFrame:
    """Assign each article a split (``role``) and a ``predicted`` section by logistic regression.

    Expects ``doc_id``, ``modified_at``, ``section``, ``n_known`` and ``weights``. Labelled articles
    modified before ``test_from`` form the training set, and later ones form the test set. The test
    accuracy is saved with the classifier under ``output``. The prediction is null for articles with
    no in-vocabulary terms, and for all articles if the training set is empty.
    """
    role = (
        when(col("n_known") == 0, EMPTY)
        .when(isnull("section"), UNLABELLED)
        .when(to_date("modified_at") < test_from, TRAIN)
        .otherwise(TEST)
    )
    articles = materialize(
        weights_df.select("doc_id", role.alias("role"), "section", "weights")
    )
    train_df = articles.filter(col("role") == TRAIN).withColumn("features", _features())
    if train_df.isEmpty():
        return articles.drop("weights").withColumn(
            "predicted", lit(None).cast("string")
        )

    indexer = StringIndexer(
        inputCol="section", outputCol="label", stringOrderType="alphabetAsc"
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    classifier = Pipeline(stages=[indexer, regression]).fit(train_df)
    predictions = predict_sections(articles, classifier)

    is_correct = (col("predicted") == col("section")).cast("double")
    test_df = predictions.filter(col("role") == TEST)
    n_test, accuracy = test_df.agg(count("*"), avg(is_correct)).first()
    folder = VersionedFolder(weights_df.sparkSession, output)
    with folder.publish(n_test=n_test, accuracy=accuracy) as version:
        classifier.save(f"{version.path}/classifier")
    return predictions


def predict_sections(weights_df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Replace ``weights`` with the ``predicted`` section, which is null for all-zero weights."""
    indexer, regression = classifier.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="name", labels=indexer.labelsArray[0]
    )
    decoded = label_decoder.transform(
        regression.transform(weights_df.withColumn("features", _features()))
    )
    predicted = when(array_max("weights") > 0, col("name"))
    return decoded.select(
        *weights_df.drop("weights").columns, predicted.alias("predicted")
    )


def load_classifier(
    spark: SparkSession, path: str
) -> tuple[PipelineModel, float | None]:
    """Load the latest classifier saved at ``path`` and its test accuracy."""
    version = VersionedFolder(spark, path).current()
    return PipelineModel.load(f"{version.path}/classifier"), version.info["accuracy"]


def _features() -> Column:
    return array_to_vector(transform("weights", lambda weight: sqrt(weight)))
