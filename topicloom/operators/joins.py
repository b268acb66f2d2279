"""Size-checked broadcast joins, and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from topicloom.runtime.limits import fits_broadcast
from topicloom.runtime.storage import materialize

_MAX_HOT_KEYS = 10_000
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so tasks are balanced only if salts greatly outnumber them.
_SALTS_PER_TASK = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_named(dfs_by_name: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (``inner`` or ``left``), handling skewed join keys.

    The lookup table is broadcast if small enough; otherwise :func:`salted_join` is used. It is
    evaluated twice, so it should be materialized or cheap to recompute.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an ``inner`` or ``left`` shuffle join, salting the hot keys of ``df`` to avoid skew.

    Rows with hot keys are salted by a hash of the ``spread_by`` columns, and the matching lookup
    rows are replicated once per salt. Sampling ``df`` only selects the keys to salt; the result
    is the same as a plain join.
    """
    salt_counts = broadcast(_hot_key_salt_counts(df, on))

    def with_salt_counts(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_hash", xxhash64(on))
        return (
            hashed.join(salt_counts, "_hash", "left")
            .fillna({"_salts": 1})
            .drop("_hash")
        )

    salted = with_salt_counts(df).withColumn(
        "_salts", pmod(xxhash64(*spread_by), "_salts")
    )
    replicated = with_salt_counts(lookup_df).withColumn(
        "_salts", explode(expr("sequence(0, _salts - 1)"))
    )
    return salted.join(replicated, [on, "_salts"], how).drop("_salts")


def _hot_key_salt_counts(df: DataFrame, on: str) -> DataFrame:
    """Return the hashes of the most frequent keys, with salt counts proportional to frequency."""
    total_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled = df.select(xxhash64(on).alias("_hash")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    hot_keys = materialize(
        sampled.groupBy("_hash").count().orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    )
    total_rows = hot_keys.agg(F.sum("count")).first()[0] or 1
    return hot_keys.select(
        "_hash", ceil(col("count") * (total_salts / total_rows)).alias("_salts")
    )
