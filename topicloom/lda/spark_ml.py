"""Vector and model conversions for ``pyspark.ml`` interoperability."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDAModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    from_json,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType, UserDefinedType

from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.settings import LdaSettings
from topicloom.runtime.batches import build_list_array
from topicloom.runtime.storage import materialize


def to_ml_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Replace ``indices`` and ``counts`` with ``features``, a sparse ``pyspark.ml`` vector."""
    counts = (
        "counts" if "counts" in vectors.columns else "array_repeat(1, size(indices))"
    )
    fields = f"'type', 0, 'size', {width}, 'indices', indices, 'values', {counts}"
    features = struct_to_vector(expr(f"named_struct({fields})"), VectorUDT())
    return vectors.withColumn("features", features).drop("indices", "counts")


def struct_to_vector(struct_col: Column, vector_type: UserDefinedType) -> Column:
    """Convert a struct to a vector via JSON, since Spark cannot cast it directly."""
    as_json = to_json(struct(struct_col.alias("vector")))
    return from_json(as_json, StructType([StructField("vector", vector_type)])).vector


def from_ml_vectors(df: DataFrame) -> DataFrame:
    """Replace sparse or dense ``pyspark.ml`` ``features`` with ``indices`` and ``counts``."""
    index = "IF(value != 0, coalesce(get(features.indices, place), place), NULL)"
    indices = array_compact(
        expr(f"transform(features.values, (value, place) -> {index})")
    )
    counts = expr("filter(features.values, value -> value != 0)")
    unwrapped = df.withColumn("features", unwrap_udt("features"))
    return unwrapped.withColumns({"indices": indices, "counts": counts}).drop(
        "features"
    )


def from_ml_model(
    ml_model: LDAModel, vocabulary: DataFrame, settings: LdaSettings
) -> TopicModel:
    """Convert a Spark ML LDA model, given the vocabulary and settings it was fitted with."""
    masses = ml_model.topicsMatrix().toArray().copy(order="C")
    if masses.shape != (vocabulary.count(), settings.k):
        raise ModelError("the fitted model does not match the vocabulary and settings")
    rows = build_list_array(np.arange(len(masses) + 1) * settings.k, masses.ravel())
    table = pa.table({"term_id": np.arange(len(masses), dtype=np.int32), "mass": rows})
    terms = vocabulary.join(vocabulary.sparkSession.createDataFrame(table), "term_id")
    return TopicModel.from_terms(settings, materialize(terms))
