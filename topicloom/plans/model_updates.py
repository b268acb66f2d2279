"""Incrementally update an online model in monthly batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicloom.lda.model import TopicModel
from topicloom.lda.online import partial_fit
from topicloom.lda.persistence import load_model_or_default, save_model
from topicloom.operators.shares import month_of
from topicloom.operators.vocabulary import vectorize
from topicloom.runtime.limits import collect_listing
from topicloom.runtime.storage import materialize_partitioned


def update_by_month(
    model: TopicModel, documents: DataFrame, output: str, until: date = date.max
) -> TopicModel:
    """Update an online model one calendar month at a time, saving it after each month.

    Expects ``doc_id``, ``published_at`` and ``tokens``. Documents with no date or no in-vocabulary
    terms are skipped. Each month is treated as a mini-batch and scaled to the full corpus size.

    If ``output`` already contains a model, the job resumes from it after the last applied month.
    Months that start after ``until`` are not processed.
    """
    spark = documents.sparkSession
    model = load_model_or_default(model, spark, output)
    with_month = documents.select(
        "doc_id", month_of("published_at").alias("month"), "tokens"
    )
    nonempty_vectors = vectorize(
        with_month.dropna(subset="month"), model.vocabulary
    ).filter("size(indices) > 0")
    vectors = materialize_partitioned(nonempty_vectors, "month")
    doc_counts = dict(collect_listing(vectors.groupBy("month").count(), "months"))

    last_applied = date.fromisoformat(
        model.notes.get("last_month", date.min.isoformat())
    )
    for month in sorted(month for month in doc_counts if last_applied < month <= until):
        batch = vectors.filter(col("month") == month)
        scale = sum(doc_counts.values()) / doc_counts[month]
        model = save_model(
            partial_fit(model, batch, scale, last_month=month.isoformat()), output
        )
    return model
