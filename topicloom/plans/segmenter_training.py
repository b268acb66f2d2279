"""Job that trains a segmenter on labeled word boundaries and evaluates it on a time-based holdout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from topicloom.operators.learned_segmentation import (
    SegmentationAccuracy,
    LearnedSegmenter,
)
from topicloom.operators.word_sets import MAIN, USER, Lexicon
from topicloom.plans.model_selection import split_by_date
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.versions import publish_table

_ACCURACY_SCHEMA = (
    "precision double, recall double, f1 double, unseen_recall double,"
    " n_supplied bigint, n_unseen bigint"
)


def train_segmenter(
    documents: DataFrame, lexicon: Lexicon, holdout_start: date, output: str
) -> tuple[LearnedSegmenter, SegmentationAccuracy]:
    """Train and evaluate a segmenter on ``(doc_id, published_at, tokens)`` rows split by date.

    Earlier rows are used for training and later rows for evaluation. Publishes
    ``<output>/segmenter`` and the single-row table ``<output>/accuracy``. The segmenter is reloaded
    from ``output`` before it is evaluated and returned.
    """
    spark = documents.sparkSession
    train_docs, test_docs = split_by_date(documents, holdout_start)
    LearnedSegmenter.learn(train_docs, lexicon.words(MAIN, USER)).save(output)
    segmenter = LearnedSegmenter.load(spark, output)
    accuracy = segmenter.accuracy(test_docs)
    publish_table(
        create_local_dataframe(spark, [accuracy], _ACCURACY_SCHEMA),
        f"{output}/accuracy",
    )
    return segmenter, accuracy
