"""Helpers for running NumPy code over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    inline_outer,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array]

_MIN_SPLITS_TO_COUNT = 4


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave at least half of them idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if cores / 2 < splits <= _MIN_SPLITS_TO_COUNT * cores:
        # Count non-empty splits: a file with one large row group has rows in only one of its splits.
        splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores, *partition_cols) if 2 * splits <= cores else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a learning curve, whose data is visible to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def derive_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    added: str,
    *,
    dropped: Sequence[str],
    sized_by: str,
    budget: int,
) -> DataFrame:
    """Add the columns returned by ``compute``, with DDL schema ``added``, and drop ``dropped``.

    Each batch passed to ``compute`` has about ``budget`` bytes or list items in column ``sized_by``.
    """
    schema = output_schema(rows.drop(*dropped), added)
    arrow_schema = to_arrow_schema(schema)

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, sized_by, budget):
            yield to_record_batch(
                {**batch_to_columns(batch), **compute(batch)}, arrow_schema
            )

    return rows.mapInArrow(derive, schema)


def derive_columns_lazily(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    added: str,
    budget: int,
) -> DataFrame:
    """Like :func:`derive_columns`, but filters on existing columns are pushed below ``compute``.

    ``compute`` receives only ``input_cols``, and ``budget`` applies to the first of those columns.
    """
    schema = StructType.fromDDL(added)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def derive(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, structs)
        for batch in bounded_batches(batches, input_cols[0], budget):
            yield to_record_batch(compute(batch), arrow_schema).to_struct_array()

    # Without the inline generator, a filter on an added column would evaluate the UDF twice.
    return rows.select("*", inline_outer(array(derive(struct(*input_cols)))))


def output_schema(rows: DataFrame, added: str) -> StructType:
    """Return the schema of ``rows`` with ``added`` appended, replacing fields of the same name."""
    added_schema = StructType.fromDDL(added)
    retained_fields = [
        field for field in rows.schema if field.name not in added_schema.names
    ]
    return StructType(retained_fields + added_schema.fields).toNullable()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that memory use is bounded by ``budget`` and the largest single row."""
    for batch in batches:
        if batch.num_rows:
            row_offsets = lengths_to_offsets(_sizes(batch[sized_by]))[:-1]
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(row_offsets // budget)) + 1),
                batch.num_rows,
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                yield batch.slice(start, stop - start)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch matching ``schema``. Matrices become list columns; missing columns are null."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            _to_arrow(columns[field.name]).cast(field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return list_lengths(column)
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    return pc.binary_length(column).fill_null(0).to_numpy()


def _to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    return build_list_array(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )
