"""Model training: from scratch, with another model's settings, or resumed from a saved state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from topicloom.lda.corpus import Corpus, store_vectors
from topicloom.lda.em import EmRun
from topicloom.lda.exchange import select_run_class
from topicloom.lda.inference import fold_in
from topicloom.lda.likelihood import likelihood_bound, log_prior
from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.online import fit_online, resume_online
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import EM, ONLINE, LdaSettings
from topicloom.operators.vocabulary import vectorize


class LearningCurvePoint(NamedTuple):
    """Convergence metrics for one training iteration."""

    iteration: int
    log_likelihood: float
    relative_change: float | None
    converged: bool


def train(
    corpus: Corpus,
    settings: LdaSettings = LdaSettings(),
    checkpoint_folder: str | None = None,
) -> TopicModel:
    """Fit a model and record its goodness-of-fit metrics in ``notes``.

    If ``checkpoint_folder`` is set, an interrupted run can be completed with :func:`resume`.
    """
    if settings.optimizer == ONLINE:
        model = fit_online(corpus, settings, checkpoint_folder)
        return replace(model, notes=_compute_online_metrics(corpus, model))
    with _init_random_run(corpus, [settings]) as run:
        (model,) = finish(run, checkpoint_folder)
        (log_likelihood,) = run.log_likelihoods()
    metrics = {
        "corpus_size": corpus.n_entries,
        "log_likelihood": log_likelihood,
        "avg_log_likelihood": log_likelihood / corpus.n_entries,
        "log_prior": log_prior(model.documents, model).first().log_prior,
    }
    return replace(model, notes=metrics)


def train_together(corpus: Corpus, fits: Sequence[LdaSettings]) -> list[TopicModel]:
    """Fit several ``em`` models in shared passes, with the same results as separate runs."""
    if len({fit.iterations for fit in fits}) != 1:
        raise ValueError("models trained together need the same number of iterations")
    with _init_random_run(corpus, fits) as run:
        return finish(run)


def refit(
    corpus: Corpus,
    earlier: Mapping[str, LdaSettings],
    iterations: int = LdaSettings.iterations,
    checkpoint_folder: str | None = None,
) -> dict[str, TopicModel]:
    """Retrain named models from scratch, reusing their topic counts, priors and optimizers.

    The ``em`` models share passes over the corpus unless ``checkpoint_folder`` is set, in which
    case each trains separately and can be resumed from a subfolder named after it. A previously
    learned alpha is held fixed.
    """
    overrides = {"iterations": iterations, "learn_alpha": False}
    fits = {name: replace(settings, **overrides) for name, settings in earlier.items()}
    if checkpoint_folder:
        return {
            name: train(corpus, fits[name], f"{checkpoint_folder}/{name}")
            for name in fits
        }
    em_fits = [fit for fit in fits.values() if fit.optimizer == EM]
    em_models = iter(train_together(corpus, em_fits) if em_fits else [])
    return {
        name: next(em_models) if fit.optimizer == EM else fit_online(corpus, fit)
        for name, fit in fits.items()
    }


def continue_training(
    model: TopicModel,
    documents: DataFrame,
    iterations: int = LdaSettings.iterations,
    checkpoint_folder: str | None = None,
    stop_after: int | None = None,
) -> TopicModel:
    """Continue training an ``em`` model on new documents, keeping its vocabulary and priors.

    Set ``stop_after`` to end the run early, e.g. for a job with a time budget, and call
    :func:`resume` to run the remaining iterations.
    """
    with _init_run_from_model(model, documents, iterations) as run:
        return finish(run, checkpoint_folder, stop_after)[0]


def resume(spark: SparkSession, checkpoint_folder: str) -> TopicModel:
    """Resume from the last complete checkpoint. The result matches an uninterrupted run."""
    state = load_model(spark, checkpoint_folder)
    if state.settings.optimizer == ONLINE:
        return resume_online(state, checkpoint_folder)
    if state.documents is None:
        raise ModelError(
            f"{checkpoint_folder} holds a compact model, which cannot be resumed"
        )
    fits = [state.settings]
    terms = state.terms.drop("mass")
    iteration = state.iterations_run
    run_cls = select_run_class(fits, state.matrix.size, state.documents)
    with run_cls(
        fits, terms, state.matrix, state.documents, iteration, analyzer=state.analyzer
    ) as run:
        return finish(run, checkpoint_folder)[0]


def train_until_converged(
    model: TopicModel,
    documents: DataFrame,
    threshold: float = 1e-4,
    max_iterations: int = 50,
) -> tuple[TopicModel, list[LearningCurvePoint]]:
    """Train an ``em`` model until the relative change in log-likelihood is below ``threshold``.

    Returns the updated model, without documents, and the learning curve starting at iteration 0.
    """
    curve: list[LearningCurvePoint] = []
    with _init_run_from_model(model, documents, max_iterations) as run:
        if run.documents("doc_id").isEmpty():
            raise ValueError("no document holds a term that the model knows")
        for iteration in range(max_iterations + 1):
            matrix = run.matrix
            run.step()
            (log_likelihood,) = run.log_likelihoods_before_step()
            change = (
                _relative_change(curve[-1].log_likelihood, log_likelihood)
                if curve
                else None
            )
            converged = change is not None and change < threshold
            curve.append(
                LearningCurvePoint(iteration, log_likelihood, change, converged)
            )
            if converged:
                break
        matrix = matrix.stored().with_head()
    terms = matrix.with_mass(run.vocabulary)
    return (
        TopicModel(run.fits[0], terms, matrix, iteration, analyzer=model.analyzer),
        curve,
    )


def fold_in_documents(model: TopicModel, documents: DataFrame) -> TopicModel:
    """Build a full model from a compact ``em`` model by folding in documents with known terms."""
    vectors = vectorize(documents.select("doc_id", "tokens"), model.vocabulary)
    fitted = fold_in(vectors.selectExpr("*", "indices AS kept"), model).filter(
        "n_known > 0"
    )
    return replace(
        model, documents=fitted.selectExpr("doc_id", "kept AS indices", "topic_counts")
    )


def finish(
    run: EmRun, checkpoint_folder: str | None = None, stop_after: int | None = None
) -> list[TopicModel]:
    """Run the remaining iterations and return the models with their documents materialised."""
    n_iterations = run.fits[0].iterations
    while run.iteration < (
        n_iterations if stop_after is None else min(n_iterations, stop_after)
    ):
        run.step()
        if checkpoint_folder and run.checkpoint_due:
            saved_model = save_model(run.models()[0], checkpoint_folder, full=True)
            run.vocabulary, run.analyzer = (
                saved_model.terms.drop("mass"),
                saved_model.analyzer,
            )
            run.continue_from(saved_model.documents)
    run.checkpoint()
    return run.models()


def _init_random_run(corpus: Corpus, fits: Sequence[LdaSettings]) -> EmRun:
    return select_run_class(fits, corpus.width, corpus.vectors).from_random(
        corpus, fits
    )


def _init_run_from_model(
    model: TopicModel, documents: DataFrame, iterations: int
) -> EmRun:
    vectors, _ = store_vectors(
        vectorize(documents.select("doc_id", "tokens"), model.vocabulary)
    )
    settings = replace(model.settings, iterations=iterations)
    run_cls = select_run_class([settings], model.matrix.size, vectors)
    return run_cls(
        [settings], model.vocabulary, model.matrix, vectors, analyzer=model.analyzer
    )


def _relative_change(previous: float, current: float) -> float:
    return abs(current - previous) / abs(previous) if previous else 0.0


def _compute_online_metrics(corpus: Corpus, model: TopicModel) -> dict[str, float]:
    bound = likelihood_bound(corpus.vectors, model).first().bound
    return {
        "corpus_size": corpus.n_entries,
        "bound": bound,
        "avg_bound": bound / corpus.n_entries,
        "log_perplexity": -bound / corpus.vocabulary.selectExpr("sum(n)").first()[0],
    }
