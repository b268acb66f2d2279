"""Select hyperparameters by time-based holdout evaluation and topic stability across seeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    log,
    size,
    sort_array,
    to_date,
    transform,
)

from topicloom.functions.arrays import array_sum
from topicloom.lda.corpus import Corpus
from topicloom.lda.likelihood import document_likelihoods
from topicloom.lda.model import TopicModel
from topicloom.lda.persistence import save_model
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import train_together
from topicloom.operators.joins import union_all
from topicloom.operators.lookup import look_up_terms
from topicloom.operators.terms import explode_terms
from topicloom.operators.topic_matching import match_term_lists
from topicloom.operators.topics import top_term_lists
from topicloom.runtime.storage import materialize


class Trial(NamedTuple):
    """One candidate's result. ``baseline`` is the perplexity under training unigram frequencies."""

    settings: LdaSettings
    vocabulary_size: int
    n_scored: int
    baseline: float | None
    perplexity: float | None
    is_best: bool = False


def split_by_date(
    documents: DataFrame, held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split documents into training and held-out ``(doc_id, tokens)`` DataFrames.

    Documents published on or after ``held_out_from`` are held out; undated ones go to training.
    """
    is_held_out = coalesce(to_date("published_at") >= held_out_from, lit(False))
    return tuple(
        documents.filter(predicate).select("doc_id", "tokens")
        for predicate in (~is_held_out, is_held_out)
    )


def compare_on_later_documents(
    documents: DataFrame,
    candidates: Sequence[LdaSettings],
    held_out_from: date,
    output: str,
) -> list[Trial]:
    """Fit each candidate on the training split and save the one with the lowest held-out perplexity.

    Documents published on or after ``held_out_from`` are excluded from the vocabulary and training;
    undated ones are used for training. Evaluation uses document completion (Wallach et al., ICML
    2009): a document's mixture is inferred from every other term, and the remaining terms are
    scored. Ties go to the earlier candidate.
    """
    train_df, held_out_df = split_by_date(documents, held_out_from)
    corpus = Corpus.from_tokens(train_df)
    held_out_vectors = _build_completion_vectors(held_out_df, corpus)

    models = train_together(corpus, candidates)
    trials = [_evaluate_trial(model, held_out_vectors) for model in models]
    best_index = min(range(len(trials)), key=lambda i: trials[i].perplexity or inf)
    save_model(
        replace(
            models[best_index], notes={"perplexity": trials[best_index].perplexity}
        ),
        output,
    )
    return [trial._replace(is_best=i == best_index) for i, trial in enumerate(trials)]


def topic_stability(
    corpus: Corpus,
    settings: LdaSettings,
    seeds: Sequence[int] = (0, 1, 2),
    n_terms: int = 20,
) -> DataFrame:
    """Fit one model per seed and match each topic's top terms against the next seed's model.

    Topics that recur across seeds reflect the corpus; the rest are artifacts of initialization.
    """
    models = train_together(corpus, [replace(settings, seed=seed) for seed in seeds])
    terms = union_all(
        model.terms.withColumns({"seed": lit(seed), "other_seed": lit(next_seed)})
        for model, seed, next_seed in zip(models, seeds, [*seeds[1:], seeds[0]])
    )
    topics = materialize(top_term_lists(terms, n_terms, ["seed", "other_seed"]))
    return match_term_lists(
        topics.select("seed", "topic", "top_terms", "other_seed"), "seed", "other_seed"
    )


def _build_completion_vectors(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Build vectors that hold out every second term, in code point order, by zeroing its count."""
    # Most training terms are too rare to appear in these documents, so avoid broadcasting them.
    distinct_terms = explode_terms(documents, "tokens").distinct()
    terms = materialize(
        corpus.vocabulary.join(distinct_terms.hint("merge"), "term", "semi")
    )
    encoded = look_up_terms(
        documents, terms.selectExpr("term", "term_id", "term AS spelling", "n")
    )
    sorted_terms_sql = "sort_array(arrays_zip(spelling, term_id, n))"
    entries_sql = f"transform({sorted_terms_sql}, (e, i) -> struct(e.term_id, 1 - i % 2 AS count, e.n))"
    held_out_entries = expr("filter(entries, e -> e.count = 0)")
    baseline_log_probs = transform(
        held_out_entries, lambda entry: log(entry.n / corpus.n_entries)
    )
    return materialize(
        encoded.withColumn("entries", sort_array(expr(entries_sql))).select(
            "doc_id",
            col("entries.term_id").alias("indices"),
            col("entries.count").alias("counts"),
            size(held_out_entries).alias("n_scored"),
            array_sum(baseline_log_probs).alias("baseline"),
        )
    )


def _evaluate_trial(model: TopicModel, held_out_vectors: DataFrame) -> Trial:
    metrics = document_likelihoods(held_out_vectors, model, held_back=True).selectExpr(
        "coalesce(sum(n_scored), 0)",
        "exp(-try_divide(sum(baseline), sum(n_scored)))",
        "exp(-try_divide(sum(log_likelihood), sum(n_scored)))",
    )
    return Trial(model.settings, model.matrix.size, *metrics.first())
