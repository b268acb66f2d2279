"""Maintain document frequencies incrementally, without rescanning the corpus.

The store holds each article's current version and its terms. Each load analyzes only versions
newer than the stored ones and converts them into per-term count deltas.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from topicloom.operators.analysis import Analyzer
from topicloom.operators.terms import explode_terms
from topicloom.operators.vocabulary import build_vocabulary, number_terms
from topicloom.runtime.storage import materialize
from topicloom.sources.corpus_store import (
    PUT,
    to_put_events,
    newest_versions,
    version_order,
)
from topicloom.sources.upserts import KeyedTable, UpsertStore, counter_table

_ARTICLES_TABLE = KeyedTable(
    "doc_id bigint, modified_at timestamp_ntz, event_id bigint, tokens array<string>",
    ["doc_id"],
    newest_versions,
)


class TermCounts:
    """Document frequency of each term across the current articles."""

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer):
        terms_table = counter_table("term string", "n_docs")
        self.store = UpsertStore(
            spark, path, {"articles": _ARTICLES_TABLE, "terms": terms_table}
        )
        self._analyzer = analyzer

    def apply_feed(self, feed: DataFrame, **metadata: Any) -> None:
        """Apply put and delete events idempotently. Events may arrive out of order."""
        articles, deltas = _compute_term_deltas(self.store, feed, self._analyzer)
        terms = deltas.withColumnRenamed("n", "n_docs")
        self.store.upsert({"articles": articles, "terms": terms}, **metadata)

    def read(self) -> DataFrame:
        """Return ``(term, n_docs)`` for terms that occur in at least one current article."""
        return self.store.read("terms").filter("n_docs > 0")


class StoredVocabulary:
    """A persisted vocabulary with stable term IDs, so existing vectors and models remain valid."""

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer):
        terms_table = counter_table("term string, term_id int", "n_before", "n_after")
        self._store = UpsertStore(
            spark, path, {"articles": _ARTICLES_TABLE, "terms": terms_table}
        )
        self._analyzer = analyzer

    def create(self, articles: DataFrame) -> None:
        """Store the initial vocabulary, assigning IDs by descending document frequency."""
        if self._store.last_load():
            raise FileExistsError("the vocabulary exists already; refresh it instead")
        texts = to_put_events(articles).select(
            "doc_id", "modified_at", "event_id", "text"
        )
        analyzed = _with_terms(texts, self._analyzer)
        vocabulary = build_vocabulary(analyzed)
        terms = vocabulary.selectExpr(
            "term", "term_id", "n AS n_before", "n AS n_after"
        )
        self._store.upsert(
            {"articles": analyzed, "terms": terms}, size=vocabulary.count()
        )

    def refresh(self, feed: DataFrame) -> None:
        """Update the counts and assign the next IDs to new terms. Replaying a feed is a no-op."""
        vocab_size = self._store.last_load().get("size", 0)
        articles, deltas = _compute_term_deltas(self._store, feed, self._analyzer)
        deltas = materialize(deltas.join(self._store.keys("terms"), "term", "left"))
        new_terms = number_terms(
            deltas.filter(isnull("term_id")).drop("term_id"), first_id=vocab_size
        )
        deltas_with_ids = deltas.dropna(subset="term_id").unionByName(new_terms)
        terms = deltas_with_ids.selectExpr(
            "term", "term_id", "0L AS n_before", "n AS n_after"
        )
        self._store.upsert(
            {"articles": articles, "terms": terms}, size=vocab_size + new_terms.count()
        )

    def read(self) -> DataFrame:
        """Return the initial and current counts as ``(term, term_id, n_before, n_after)``."""
        return self._store.read("terms").filter("n_before > 0 OR n_after > 0")


def _with_terms(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    return materialize(replace(analyzer, distinct=True).analyze(texts))


def _compute_term_deltas(
    store: UpsertStore, events: DataFrame, analyzer: Analyzer
) -> tuple[DataFrame, DataFrame]:
    """Return the changed articles with their new tokens, and the ``(term, n)`` count deltas."""
    text = when(col("op") == PUT, col("text")).alias("text")
    latest_events = newest_versions(
        events.select("doc_id", "modified_at", "event_id", text)
    )
    stored = store.lookup("articles", events).select(
        "doc_id", version_order().alias("stored"), col("tokens").alias("old_tokens")
    )
    updates = latest_events.join(stored, "doc_id", "left").filter(
        isnull("stored") | (version_order() > col("stored"))
    )
    changed_articles = _with_terms(updates.drop("stored"), analyzer)
    signed = changed_articles.selectExpr(
        "stack(2, 1L, tokens, -1L, old_tokens) AS (sign, tokens)"
    )
    deltas = (
        explode_terms(signed, "tokens", "sign")
        .groupBy("term")
        .agg(F.sum("sign").alias("n"))
    )
    return changed_articles.drop("old_tokens"), deltas.filter("n != 0")
