"""Helpers for deriving columns from document text while all other columns stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.llm.texts import Texts
from topicloom.runtime.batches import Columns, bounded_batches, to_record_batch


def with_text_columns(
    df: DataFrame,
    compute_fn: Callable[[Texts], Columns],
    output_ddl: str,
    *,
    source: str = "text",
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, overwriting any with the same name.

    ``compute_fn`` receives complete values of the ``source`` column in batches of about
    ``batch_bytes``. Each task has its own copy of the function, so it can safely keep a cache.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def derive_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": array}) for array in arrays)
        for batch in bounded_batches(batches, "text", batch_bytes):
            yield to_record_batch(
                compute_fn(Texts.of(batch["text"])), arrow_schema
            ).to_struct_array()

    result_col = unique_column_name(df, "result")
    derived_df = df.withColumn(result_col, derive_columns(source))
    return derived_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
