"""Full-scan search for query sets of any size, split into blocks small enough to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from topicloom.runtime.limits import measure_bytes
from topicloom.runtime.storage import materialize, scratch_path

# Creates a broadcast variable that is destroyed once the current block has been searched.
BroadcastFn = Callable[[Any], Broadcast]


def iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect distinct rows in one or more hash-partitioned blocks of about ``block_bytes``."""
    n_blocks = max(1, math.ceil(measure_bytes(queries) / max(1, block_bytes)))
    block_id = pmod(xxhash64(*queries.columns), n_blocks)
    return (queries.filter(block_id == i).toArrow() for i in range(n_blocks))


def search_in_blocks(
    queries: DataFrame,
    block_bytes: int,
    search_fn: Callable[[pa.Table, BroadcastFn], DataFrame],
) -> DataFrame:
    """Run ``search_fn`` on each block from :func:`iter_query_blocks` and materialise the results.

    Each block's results are written and its broadcasts destroyed before the next is collected.
    """
    spark = queries.sparkSession
    path = scratch_path(spark, "found")
    broadcasts = ExitStack()

    def broadcast_for_block(value: Any) -> Broadcast:
        broadcast = spark.sparkContext.broadcast(value)
        broadcasts.callback(broadcast.destroy)
        return broadcast

    for block in iter_query_blocks(materialize(queries), block_bytes):
        with broadcasts:
            results_df = search_fn(block.combine_chunks(), broadcast_for_block)
            results_df.write.parquet(path, mode="append")
    return spark.read.schema(results_df.schema).parquet(path)
