"""Streaming reader for the article feed, and a base class for exactly-once micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from topicloom.runtime.batches import spread
from topicloom.runtime.storage import materialize_columns, scratch_scope
from topicloom.sources.corpus_store import PUT
from topicloom.sources.tables import SCHEMAS

EVENT_KEY = ("event_id",)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state"
    ".RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream of article changes."""
    reader = spark.readStream.schema(SCHEMAS["article_feed"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def deduplicate_puts(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` for put events, deduplicated by ``event_id``.

    There is no watermark, because duplicates can arrive at any time and late events are never
    dropped. Streaming deduplication runs only after the shuffle, so each task deduplicates locally
    first. This prevents skew when one event is redelivered many times.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    puts = feed.filter(col("op") == PUT).select("event_id", *columns)
    return puts.mapInArrow(deduplicate_batches, puts.schema).dropDuplicates(
        ["event_id"]
    )


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output in one folder.

    The output records the last applied batch id, which makes writes idempotent. If the job stops
    before the checkpoint commits that batch, Spark replays it and the job skips applying it.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or run at ``trigger_interval``, e.g. ``"1 minute"``.

        Deduplication state is kept off-heap in RocksDB unless the session configures a state store.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _temporary_conf_defaults(feed.sparkSession, _ROCKSDB_STATE_CONF):
            return (
                self.prepare(feed)
                .writeStream.option("checkpointLocation", f"{self._folder}/checkpoint")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start()
            )

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return feed

    @abstractmethod
    def last_batch(self) -> int:
        """Return the id of the last batch committed to the output, or -1 if there is none."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's results together with its id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            # Fully consume even a replayed batch, or the state store would miss its updates.
            materialized = materialize_columns(batch)
            if batch_id > self.last_batch():
                self.apply(spread(materialized), batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A stream keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
