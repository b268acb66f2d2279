"""Row numbering and ranking without shuffling all rows into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from topicloom.runtime.storage import materialize

# monotonically_increasing_id() stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    Rows are range-sorted and materialized to fix the partition boundaries. Each row number is the
    row's offset in its partition plus the sizes of the preceding partitions. Output stays sorted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    return _add_contiguous_index(sorted_df, output_col, start)


def add_row_number_in_storage_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a materialized, optionally filtered DataFrame from 0 in storage order."""
    return _add_contiguous_index(
        df.withColumn(output_col, monotonically_increasing_id()), output_col, 0
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows, sorted by ``order_by``."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, spark_partition_id())
    )
    local_sum = (
        F.sum(value).over(Window.partitionBy(output_col).orderBy(*order_by)) - value
    )
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, col(output_col), value) + local_sum
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based ``rank``.

    Each task contributes only its local top ``count`` rows per group, so large groups cause no skew.
    Spark does this automatically for small limits; larger ones are first applied per input partition.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), *group_cols, "_task"
        )
    return rank_and_limit(df.drop("_task"), *group_cols)


def _add_contiguous_index(df: DataFrame, id_col: str, start: int) -> DataFrame:
    partition_id = shiftright(id_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(id_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return df.withColumn(
        id_col, _partition_offset(df, partition_id, lit(1)) + row_offset + start
    )


def _partition_offset(df: DataFrame, partition_id: Column, value: Column) -> Column:
    """Return the sum of ``value`` over all partitions preceding the row's partition."""
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(p, 0) for p in range(max(totals, default=0))), initial=0
    )
    # Use one JSON literal; an array of literals would grow the query plan with the partition count.
    return from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
