"""Size limits checked before every broadcast and collect."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES = "spark.topicloom.broadcastBytes"
DRIVER_BYTES = "spark.topicloom.driverBytes"
GROUP_ENTRIES = "spark.topicloom.groupEntries"
STORE_BUCKETS = "spark.topicloom.storeBuckets"

_MAX_LISTED_ROWS = 100_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. Larger data is joined instead of broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def driver_bytes(spark: SparkSession) -> int:
    """Return the byte limit on topic masses sent through the driver over all iterations of a fit."""
    return int(spark.conf.get(DRIVER_BYTES, str(192 << 20)))


def group_entries(spark: SparkSession) -> int:
    """Return the maximum number of document-term pairs per group for single-task training."""
    return int(spark.conf.get(GROUP_ENTRIES, "1000000"))


def store_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new upsert table."""
    return int(spark.conf.get(STORE_BUCKETS, "16"))


def measure_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size in bytes with a distributed aggregation."""
    row_bytes_sql = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").collect()[0][0]


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is within the broadcast limit."""
    return measure_bytes(df) <= broadcast_bytes(df.sparkSession)


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it exceeds the broadcast limit."""
    return df.toArrow() if fits_broadcast(df) else None


def collect_listing(df: DataFrame, description: str) -> list[Row]:
    """Collect a job's control values, such as model names or months; raise if there are too many."""
    rows = df.take(_MAX_LISTED_ROWS + 1)
    if len(rows) > _MAX_LISTED_ROWS:
        raise ValueError(f"more than {_MAX_LISTED_ROWS} {description}")
    return rows


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_sql = _bytes_sql("item", data_type.elementType)
        return f"8L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    return "8L"
