"""A persistent corpus updated from a change feed of put and delete events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, percentile_approx, struct

from topicloom.sources.upserts import COMPACT_AFTER, KeyedTable, UpsertStore

PUT, DELETE = "put", "delete"

_COLUMNS = ["doc_id", "modified_at", "event_id", "op", "path", "source", "text"]
_SCHEMA = (
    "doc_id bigint, modified_at timestamp_ntz, event_id bigint, op string, path string,"
    " source string, text string"
)


def version_order() -> Column:
    """Return the sort key for article versions, oldest first. A null ``event_id`` loses ties."""
    return struct("modified_at", "event_id")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each ``doc_id``, using partial aggregation before the shuffle."""
    payload = struct(*versions.drop("doc_id").columns)
    latest = versions.groupBy("doc_id").agg(
        max_by(payload, version_order()).alias("newest")
    )
    return latest.select("doc_id", "newest.*")


def to_put_events(articles: DataFrame) -> DataFrame:
    """Convert articles to put events with a null ``event_id``."""
    return articles.withColumns({"event_id": lit(None).cast("long"), "op": lit(PUT)})


def split_by_arrival(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change feed by ``arrived_at`` into consecutive batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    arrival_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', arrived_at)"
    )
    cutoffs = (
        quantiles and feed.agg(percentile_approx(arrival_micros, quantiles)).first()[0]
    )
    batch_id = sum(
        ((arrival_micros >= cutoff).cast("int") for cutoff in cutoffs or []), lit(0)
    )
    return [feed.filter(batch_id == i) for i in range(num_batches)]


class CorpusStore:
    """Upsert store holding the latest version of each article.

    Deletes are kept as tombstones so that a late-arriving older put cannot restore an article.
    Loads are therefore idempotent and can be applied in any order.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER
    ):
        articles_table = KeyedTable(_SCHEMA, ["doc_id"], newest_versions)
        self._store = UpsertStore(
            spark, path, {"articles": articles_table}, compact_after
        )

    def add_articles(self, articles: DataFrame) -> None:
        """Upsert a table with one row per ``doc_id``, typically for the initial load."""
        self._store.upsert({"articles": to_put_events(articles).select(*_COLUMNS)})

    def apply_feed(self, feed: DataFrame) -> None:
        """Merge a batch of change events. On failure, the store is left unchanged."""
        self._store.upsert({"articles": newest_versions(feed.select(*_COLUMNS))})

    def articles(self) -> DataFrame:
        """Return the current articles, excluding tombstones."""
        return self._store.read("articles").filter(col("op") == PUT).drop("op")
