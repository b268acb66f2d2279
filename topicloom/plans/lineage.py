"""Track topic lineage across calendar quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, trunc, year

from topicloom.lda.grouped import save_group_models
from topicloom.lda.restarts import train_best_per_group
from topicloom.lda.settings import LdaSettings
from topicloom.operators.topic_matching import MIN_LINK_SIMILARITY, topic_lineage


def quarterly_lineage(
    documents: DataFrame,
    output: str,
    settings: LdaSettings = LdaSettings(iterations=50),
    min_similarity: float = MIN_LINK_SIMILARITY,
    starts: int = 1,
) -> DataFrame:
    """Fit and save one model per calendar quarter of ``published_at``, then link their topics.

    Returns one row per ``quarter`` (its start date) and topic; see :func:`topic_lineage`. Undated
    documents are excluded. Each quarter keeps the highest-likelihood fit out of ``starts`` random
    initializations, because a poor fit can conflate two topics, which shows up as a spurious merge
    followed by a split in the next quarter.
    """
    quarter = trunc(to_date("published_at"), "quarter").alias("quarter")
    dated_docs = documents.select("doc_id", quarter, "tokens").dropna(subset="quarter")
    fitted_models = train_best_per_group(dated_docs, "quarter", settings, starts)
    terms = save_group_models(fitted_models, "quarter", settings, output)

    period = year("quarter") * 4 + F.quarter("quarter") - 1
    period_terms = terms.select(period.alias("period"), "term", "mass")
    lineage = topic_lineage(period_terms, settings.k, min_similarity)
    quarter_start = expr("make_date(period DIV 4, period % 4 * 3 + 1, 1)")
    return lineage.select(
        quarter_start.alias("quarter"), *lineage.drop("period").columns
    )
