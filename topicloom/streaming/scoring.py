"""Streaming jobs that score incoming articles with a topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from topicloom.functions.mixtures import dominant_topic
from topicloom.lda.inference import fold_in, infer_mixtures
from topicloom.lda.model import TopicModel
from topicloom.operators.analysis import Analyzer
from topicloom.sources.upserts import KeyedTable, UpsertStore, counter_table
from topicloom.streaming.feed import EVENT_KEY, FeedJob, deduplicate_puts

# Each event is scored exactly once, so the merge function is a no-op.
_SCORES_TABLE = KeyedTable(
    "event_id bigint, doc_id bigint, n_known int, weights array<double>",
    EVENT_KEY,
    lambda df: df,
)


class ArticleScores(FeedJob):
    """Infer the topic mixture of each article version exactly once, including late arrivals."""

    def __init__(
        self, spark: SparkSession, folder: str, model: TopicModel, analyzer: Analyzer
    ):
        super().__init__(folder)
        self._spark = spark
        self._model = model
        self._analyzer = analyzer
        self._store = UpsertStore(
            spark, f"{folder}/scores", {"scores": _SCORES_TABLE}, buckets=1
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_puts(feed, "doc_id", "text")

    def last_batch(self) -> int:
        return self._store.last_load().get("batch_id", -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        documents = self._analyzer.for_scoring(batch, self._model.vocabulary, EVENT_KEY)
        scores = infer_mixtures(documents, self._model, EVENT_KEY)
        self._store.upsert({"scores": scores}, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return ``(event_id, doc_id, n_known, weights)``."""
        return self._store.unmerged("scores")


class DailyTopicVolume(FeedJob):
    """Count put events by modification date and dominant topic.

    Late events update the counts for their modification date, with no lateness cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TopicModel,
        analyzer: Analyzer,
        late_after_hours: int = 24,
    ):
        super().__init__(folder)
        self._model = model
        self._analyzer = analyzer
        self._late_after_hours = late_after_hours
        volume_table = counter_table("day date, topic int", "n_events", "n_late")
        self._store = UpsertStore(spark, f"{folder}/volume", {"volume": volume_table})

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_puts(feed, "modified_at", "arrived_at", "text").selectExpr(
            "event_id",
            "to_date(modified_at) AS day",
            f"arrived_at > modified_at + INTERVAL {self._late_after_hours} HOURS AS is_late",
            "text",
        )

    def last_batch(self) -> int:
        return self._store.last_load().get("batch_id", -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        documents = self._analyzer.for_scoring(batch, self._model.vocabulary, EVENT_KEY)
        scores = fold_in(documents, self._model, EVENT_KEY)
        volume = scores.groupBy(
            "day", dominant_topic(col("weights")).alias("topic")
        ).agg(count("*").alias("n_events"), count_if("is_late").alias("n_late"))
        self._store.upsert({"volume": volume}, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return ``(day, topic, n_events, n_late)``. Articles with no known terms get topic -1."""
        return self._store.read("volume")
