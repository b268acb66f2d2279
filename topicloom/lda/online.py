"""Online variational Bayes (Hoffman, Blei and Bach, NIPS 2010): one Spark pass per mini-batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.arrays import array_from_template
from topicloom.functions.seeding import uniform_sql
from topicloom.lda import priors
from topicloom.lda.corpus import Corpus
from topicloom.lda.decay import DecayingMatrix
from topicloom.lda.inference import SCORING_TOLERANCE
from topicloom.lda.matrix import TermMatrix, compute_prefix_sums
from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.persistence import save_model
from topicloom.lda.settings import ONLINE, LdaSettings
from topicloom.lda.special import digamma
from topicloom.lda.sums import PARTIAL_SUMS_SCHEMA, TermSums, add_up, pack_sums
from topicloom.lda.updates import expected_log_mixtures, expected_weights, solve_gamma
from topicloom.operators.terms import DOC_KEY
from topicloom.runtime.batches import bounded_batches, to_record_batch
from topicloom.runtime.limits import driver_bytes
from topicloom.runtime.storage import materialize, materialize_partitioned
from topicloom.runtime.versions import VersionedFolder

# The learning rate for mini-batch i is (LEARNING_OFFSET + i) ** -LEARNING_DECAY.
LEARNING_OFFSET = 1024
LEARNING_DECAY = 0.51
BASE_BATCH_FRACTION = 0.05

# Mini-batches are noisy samples, so a loose convergence tolerance is enough for training.
TRAINING_TOLERANCE = 1e-4

_MAX_REREAD_ENTRIES = 200_000_000


def compute_batch_fraction(n_entries: int) -> float:
    """Return the fraction of documents sampled per mini-batch: 5%, or more for a tiny corpus."""
    return min(1.0, BASE_BATCH_FRACTION + 1 / n_entries)


def corpus_size(vectors: DataFrame) -> DataFrame:
    """Return one row with the document, entry and nonzero counts, and the mini-batch fraction."""
    sizes = vectors.selectExpr(
        "count(*) AS n_docs",
        "coalesce(sum(size(counts)), 0) AS n_entries",
        "coalesce(sum(size(array_remove(counts, 0))), 0) AS n_nonzero",
    )
    return with_batch_fraction(sizes)


def with_batch_fraction(sizes: DataFrame) -> DataFrame:
    """Add ``batch_share`` as in :func:`compute_batch_fraction`, or null if ``n_entries`` is 0."""
    fraction = least(lit(1.0), BASE_BATCH_FRACTION + 1 / col("n_entries"))
    return sizes.withColumn("batch_share", when(col("n_entries") > 0, fraction))


def fit_online(
    corpus: Corpus,
    settings: LdaSettings,
    checkpoint_dir: str | None = None,
    stop_after: int | None = None,
) -> TopicModel:
    """Train a model from random masses near 1. Mini-batches with no terms do not count as updates.

    If ``checkpoint_dir`` is set, the vectors are written there once and the masses are saved at
    every checkpoint interval. ``stop_after`` ends the run early; :func:`resume_online` resumes it.
    """
    settings.require(ONLINE, "online training")
    init_sql = f"0.8D + 0.4D * {uniform_sql('term_id', settings.seed, '{}')}"
    terms = corpus.vocabulary.withColumn(
        "mass", array_from_template(init_sql, range(settings.k))
    )
    matrix = TermMatrix.from_table(
        terms, corpus.width, settings.k, _head_size(corpus, settings)
    )
    metadata = {"draws_done": 0, "corpus_size": corpus.n_entries}
    if checkpoint_dir:
        with VersionedFolder(
            matrix.spark, f"{checkpoint_dir}/vectors"
        ).publish() as version:
            version.write_table(corpus.vectors)
        metadata["vectors_version"] = version.number
    state = TopicModel(settings, terms, matrix, 0, metadata, analyzer=corpus.analyzer)
    return _run_remaining_iterations(state, corpus, checkpoint_dir, stop_after)


def resume_online(state: TopicModel, checkpoint_dir: str) -> TopicModel:
    """Resume training from a checkpointed ``state`` and run the remaining mini-batches."""
    version = VersionedFolder(state.matrix.spark, f"{checkpoint_dir}/vectors").latest()
    if version is None or version.number != state.notes.get("vectors_version"):
        raise ModelError(
            f"{checkpoint_dir} holds a compact model, without its own vectors"
        )
    vocabulary = state.terms.drop("mass")
    n_entries = state.notes["corpus_size"]
    corpus = Corpus(
        version.table(), materialize(vocabulary), state.matrix.size, n_entries
    )
    return _run_remaining_iterations(state, corpus, checkpoint_dir)


def partial_fit(
    model: TopicModel, vectors: DataFrame, scale: float, **metadata: Any
) -> TopicModel:
    """Return the model updated with one mini-batch from a corpus ``scale`` times the batch size."""
    settings = model.settings
    n_updates = model.iterations_run + 1
    settings.require(ONLINE, "learning from a batch")
    masses = DecayingMatrix.of(model.matrix)
    n_partitions = vectors.rdd.getNumPartitions()
    expected_counts, partial_sums = _compute_expected_counts(
        masses, vectors, n_partitions, settings, SCORING_TOLERANCE
    )
    matrix = _apply_online_update(
        masses, expected_counts, scale, settings, n_updates
    ).whole()
    if settings.learn_alpha and expected_counts.totals.any():
        settings = _update_alpha(settings, partial_sums, n_updates)
    terms = matrix.with_mass(model.vocabulary)
    return TopicModel(
        settings, terms, matrix, n_updates, metadata, analyzer=model.analyzer
    )


def _head_size(corpus: Corpus, settings: LdaSettings) -> int:
    """Return how many leading terms can have their per-batch sums collected to the driver."""
    max_rows = driver_bytes(corpus.vectors.sparkSession) // (8 * settings.k)
    if corpus.width * settings.iterations <= max_rows:
        return corpus.width
    inclusion_prob = least(
        col("n") * compute_batch_fraction(corpus.n_entries), lit(1.0)
    )
    cutoffs, expected_rows = compute_prefix_sums(
        corpus.vocabulary, corpus.width, inclusion_prob * settings.iterations
    )
    return cutoffs[np.searchsorted(expected_rows, max_rows, "right") - 1]


def _run_remaining_iterations(
    state: TopicModel,
    corpus: Corpus,
    checkpoint_dir: str | None,
    stop_after: int | None = None,
) -> TopicModel:
    settings = state.settings
    n_updates = state.iterations_run
    masses = DecayingMatrix.of(state.matrix)
    iterations = range(settings.iterations)[state.notes["draws_done"] : stop_after]
    fraction = compute_batch_fraction(corpus.n_entries)
    batches = _sample_mini_batches(corpus, iterations, settings.seed, fraction)
    for batch_number, (batch, n_partitions) in enumerate(batches, iterations.start + 1):
        expected_counts, partial_sums = _compute_expected_counts(
            masses,
            batch,
            n_partitions,
            settings,
            TRAINING_TOLERANCE,
            settings.iterations,
        )
        if expected_counts.totals.any():
            n_updates += 1
            masses = _apply_online_update(
                masses, expected_counts, 1 / fraction, settings, n_updates
            )
            if settings.learn_alpha:
                settings = _update_alpha(settings, partial_sums, n_updates)
        if checkpoint_dir and batch_number % settings.checkpoint_interval == 0:
            matrix = masses.whole()
            masses = DecayingMatrix.of(matrix)
            terms = matrix.with_mass(corpus.vocabulary)
            metadata = {**state.notes, "draws_done": batch_number}
            state = TopicModel(
                settings, terms, matrix, n_updates, metadata, analyzer=state.analyzer
            )
            state = save_model(state, checkpoint_dir)
    matrix = masses.whole()
    terms = matrix.with_mass(corpus.vocabulary)
    model = TopicModel(settings, terms, matrix, n_updates, analyzer=state.analyzer)
    return priors.refit_prior(model, corpus.vectors) if settings.learn_alpha else model


def _sample_mini_batches(
    corpus: Corpus, iterations: range, seed: int, fraction: float
) -> Iterator[tuple[DataFrame, int]]:
    """Yield an independent sample of the corpus for each iteration, with its partition count.

    For a large corpus, all samples are materialized in one pass and partitioned by iteration, to
    avoid a full scan per iteration.
    """
    predicate = f"{uniform_sql('doc_id', seed, '{}')} < {fraction}D"
    if corpus.n_entries <= _MAX_REREAD_ENTRIES or not iterations:
        n_partitions = corpus.vectors.rdd.getNumPartitions()
        return (
            (corpus.vectors.where(predicate.format(i)), n_partitions)
            for i in iterations
        )
    iterations_sql = f"sequence({iterations[0]}, {iterations[-1]})"
    batch_ids = expr(f"explode(filter({iterations_sql}, i -> {predicate.format('i')}))")
    samples = materialize_partitioned(
        corpus.vectors.withColumn("draw", batch_ids), "draw"
    )
    batches = (samples.where(f"draw = {i}") for i in iterations)
    return ((batch, batch.rdd.getNumPartitions()) for batch in batches)


def _apply_online_update(
    masses: DecayingMatrix,
    expected_counts: TermMatrix,
    scale: float,
    settings: LdaSettings,
    step: int,
) -> DecayingMatrix:
    rate = _learning_rate(step)
    return masses.blend(1 - rate, expected_counts, rate * scale, rate * settings.beta)


def _update_alpha(
    settings: LdaSettings, partial_sums: DataFrame, step: int
) -> LdaSettings:
    mean_log_theta = priors.mean_log_mixture(partial_sums, settings.k)
    alpha = priors.apply_newton_step(
        np.array(settings.alpha), mean_log_theta, _learning_rate(step)
    )
    return replace(settings, alpha=alpha)


def _learning_rate(step: int) -> float:
    return (LEARNING_OFFSET + step) ** -LEARNING_DECAY


def _compute_expected_counts(
    masses: DecayingMatrix,
    vectors: DataFrame,
    n_partitions: int,
    settings: LdaSettings,
    tolerance: float,
    n_passes: int = 1,
) -> tuple[TermMatrix, DataFrame]:
    """Run the E-step, returning the expected term-topic counts and their per-task partial sums.

    The partial sums also include the columns of ``priors.MIXTURE_SUMS_SCHEMA``, and are
    materialized if ``learn_alpha`` is set or the matrix has a tail.
    """
    matrix = masses.for_documents(vectors)
    reader = matrix.reader(partial(expected_weights, totals=masses.totals))
    alpha = np.array(settings.alpha)
    max_entries = matrix.entries_at_a_time
    schema = StructType.fromDDL(f"{PARTIAL_SUMS_SCHEMA}, {priors.MIXTURE_SUMS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_sums = TermSums(reader.head.value)
        mixture_sums = {
            "n_docs": np.zeros(1, int),
            "log_mixture": np.zeros((1, len(alpha))),
        }
        for bags in map(reader.read, bounded_batches(batches, "indices", max_entries)):
            for padded_batch in bags.stacks():
                gamma = solve_gamma(padded_batch, alpha, tolerance)
                doc_weights = np.exp(digamma(gamma))
                term_sums.add(
                    bags, padded_batch, doc_weights, padded_batch.norms(doc_weights)
                )
                mixture_sums["n_docs"] += len(gamma)
                mixture_sums["log_mixture"] += expected_log_mixtures(gamma).sum(axis=0)
            yield to_record_batch(term_sums.take_tail(bags), arrow_schema)
        yield to_record_batch(pack_sums(term_sums.finish()), arrow_schema)
        yield to_record_batch(mixture_sums, arrow_schema)

    partial_sums = matrix.attach(vectors, DOC_KEY).mapInArrow(
        aggregate_partition, schema
    )
    if matrix.tail is not None or settings.learn_alpha:
        partial_sums = materialize(partial_sums)
    expected_counts = add_up(partial_sums, n_partitions, matrix, n_passes)
    reader.head.unpersist()
    return expected_counts.stored(), partial_sums
