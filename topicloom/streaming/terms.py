"""Streaming jobs that track term statistics for incoming articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from topicloom.operators.analysis import Analyzer
from topicloom.operators.joins import lookup_join
from topicloom.operators.terms import explode_terms
from topicloom.plans.term_index import TermCounts
from topicloom.runtime.storage import materialize
from topicloom.sources.corpus_store import PUT
from topicloom.sources.upserts import KeyedTable, UpsertStore
from topicloom.streaming.feed import EVENT_KEY, FeedJob


class LiveTermCounts(FeedJob):
    """Maintain each term's document frequency as articles are added, updated and deleted."""

    def __init__(self, spark: SparkSession, folder: str, analyzer: Analyzer):
        super().__init__(folder)
        self._counts = TermCounts(spark, f"{folder}/counts", analyzer)

    def last_batch(self) -> int:
        return self._counts.store.last_load().get("batch_id", -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.apply_feed(batch, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return ``(term, n_docs)`` over the current version of every article."""
        return self._counts.read()


class UnknownTermWatch(FeedJob):
    """Track recurring out-of-vocabulary terms, which signal that the model needs retraining."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: DataFrame,
        analyzer: Analyzer,
        min_docs: int = 3,
    ):
        super().__init__(folder)
        self._known = vocabulary.select("term", lit(True).alias("known"))
        self._analyzer = analyzer
        self._min_docs = min_docs
        term_stats_schema = (
            "term string, n_docs bigint, last_arrival timestamp_ntz,"
            " first struct<arrived_at: timestamp_ntz, event_id: bigint>"
        )
        tables = {
            "seen": KeyedTable(
                "term string, doc_id bigint", ["term", "doc_id"], _merge_seen
            ),
            "terms": KeyedTable(term_stats_schema, ["term"], _merge_unknown_term_stats),
        }
        self._store = UpsertStore(spark, f"{folder}/watch_list", tables)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(col("op") == PUT).select(
            "event_id", "doc_id", "arrived_at", "text"
        )

    def last_batch(self) -> int:
        return self._store.last_load().get("batch_id", -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        analyzed = self._analyzer.analyze(
            batch.dropDuplicates(list(EVENT_KEY)), EVENT_KEY
        )
        terms = explode_terms(analyzed, "tokens", "event_id", "doc_id", "arrived_at")
        unknown_terms = materialize(
            lookup_join(terms, self._known, "term", "left", spread_by=EVENT_KEY)
            .filter(isnull("known"))
            .groupBy("term", "doc_id")
            .agg(
                F.max("arrived_at").alias("last_arrival"),
                F.min(struct("arrived_at", "event_id")).alias("first"),
            )
        )
        already_counted = self._store.lookup("seen", unknown_terms).withColumn(
            "n_docs", lit(0)
        )
        changes = unknown_terms.join(
            already_counted, ["term", "doc_id"], "left"
        ).fillna({"n_docs": 1})
        seen = unknown_terms.select("term", "doc_id")
        self._store.upsert(
            {"seen": seen, "terms": _merge_unknown_term_stats(changes)},
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        """Return ``(term, n_docs, first_event_id, last_day)`` where ``n_docs >= min_docs``."""
        frequent_terms = self._store.read("terms").filter(
            col("n_docs") >= self._min_docs
        )
        return frequent_terms.selectExpr(
            "term",
            "n_docs",
            "first.event_id AS first_event_id",
            "date(last_arrival) AS last_day",
        )


def _merge_seen(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _merge_unknown_term_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("n_docs").alias("n_docs"),
        F.max("last_arrival").alias("last_arrival"),
        F.min("first").alias("first"),
    )
