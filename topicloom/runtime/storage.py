"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from topicloom.runtime.files import FileSystem

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[list[str]] = ContextVar("scratch paths")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting: there a temporary folder is visible to every
    task, and on a cluster it is not.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="topicloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. An enclosing :func:`scratch_scope` deletes it."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _SCOPE.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block, even if it raised.

    Results needed afterwards must be written before exit, to a path allocated outside the block.
    Only paths from :func:`scratch_path` are ever deleted. Checkpoints are left to Spark's cleaner.
    """
    scratch_paths: list[str] = []
    token = _SCOPE.set(scratch_paths)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def truncate_plan(rows: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD so that the query plan does not grow across iterations.

    Nothing is persisted. Spark keeps the RDD lineage and uses it to recompute lost partitions.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet to allow column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "columns")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like :func:`materialize`, but partition by ``partition_col`` to allow partition pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, partition_col)
    # Rebalance to avoid small files and split skewed partitions.
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
