"""Saving and loading models.

A model is stored under ``<path>/model`` as a version containing the Parquet table ``terms``
(vocabulary and matrix), the ``documents`` table for a full model, and a manifest of its settings
and notes. If the model has an analyzer, its options, ``word_lists`` and fitted state are saved too.
"""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.settings import LdaSettings
from topicloom.operators.analysis import Analyzer
from topicloom.operators.learned_segmentation import LearnedSegmenter
from topicloom.operators.word_sets import Lexicon
from topicloom.runtime.versions import Version, VersionedFolder


def model_versions(spark: SparkSession, path: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{path}/model")


def save_model(model: TopicModel, path: str, *, full: bool = False) -> TopicModel:
    """Save a model, replacing any previous one, and return it backed by the saved tables.

    A compact save is sufficient for scoring. A ``full`` save also stores each document's terms and
    topic counts so that training can resume.
    """
    return publish_model(model, model_versions(model.matrix.spark, path), full=full)


def publish_model(
    model: TopicModel,
    folder: VersionedFolder,
    *,
    full: bool = False,
    keep_earlier: bool = False,
) -> TopicModel:
    """Like :func:`save_model`, for jobs that publish repeatedly to :func:`model_versions`."""
    if full and model.documents is None:
        raise ModelError("a full save needs a model that has its documents")
    if not np.isfinite(model.matrix.totals).all():
        raise ModelError(
            "the model's masses are not finite, so it replaces no earlier one"
        )
    with folder.publish(
        keep_earlier=keep_earlier,
        settings=asdict(model.settings),
        vocabulary_size=model.matrix.size,
        iterations_run=model.iterations_run,
        notes=dict(model.notes),
    ) as version:
        version.write_table(model.terms, "terms")
        if full:
            version.write_table(model.documents, "documents")
        analyzer = model.analyzer and _write_analyzer(model.analyzer, version)
    documents = version.table("documents") if full else None
    return replace(
        model, terms=version.table("terms"), documents=documents, analyzer=analyzer
    )


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load the latest model at ``path``, compact or full, and validate that it is complete."""
    version = model_versions(spark, path).latest()
    if version is None:
        raise ModelError(f"{path} holds no complete model")
    return load_version(version)


def load_model_or_default(
    default: TopicModel, spark: SparkSession, path: str
) -> TopicModel:
    """Load the latest model at ``path``, or return ``default`` if none has been saved."""
    version = model_versions(spark, path).latest()
    return default if version is None else load_version(version)


def load_version(version: Version) -> TopicModel:
    """Load a specific version from :func:`model_versions`."""
    if "settings" not in version.info:
        raise ModelError(
            f"{version.path} holds a sparse model, which SparseModel.load reads"
        )
    try:
        tables = {name: version.table(name) for name in version.schemas}
    except AnalysisException as error:
        raise ModelError(f"{version.path} lacks one of the model's tables") from error
    model = TopicModel.from_terms(
        LdaSettings(**version.info["settings"]), tables["terms"]
    )
    if model.matrix.size != version.info["vocabulary_size"]:
        raise ModelError(f"{version.path} lacks some of the model's terms")
    return replace(
        model,
        iterations_run=version.info["iterations_run"],
        notes=version.info["notes"],
        documents=tables.get("documents"),
        analyzer=(
            _load_validated_analyzer(version) if "analysis" in version.info else None
        ),
    )


def _write_analyzer(analyzer: Analyzer, version: Version) -> Analyzer:
    tables = {"word_lists": analyzer.lexicon.entries.withColumnRenamed("word", "entry")}
    if analyzer.by_context:
        if analyzer.word_counts is None:
            raise ModelError(
                "an analyzer that cuts by context must be fitted before it is saved"
            )
        tables["word_counts"] = analyzer.word_counts
    if analyzer.segmenter:
        tables["segmenter"] = analyzer.segmenter.words
    for name, table in tables.items():
        version.write_table(table, name)
    version.info["analysis"] = {
        "options": {
            name: flag
            for name, flag in vars(analyzer).items()
            if isinstance(flag, bool)
        },
        "rows": {name: version.table(name).count() for name in tables},
    }
    return _read_analyzer(version)


def _load_validated_analyzer(version: Version) -> Analyzer:
    row_counts = version.info["analysis"]["rows"]
    if any(
        version.table(name).count() != expected for name, expected in row_counts.items()
    ):
        raise ModelError(
            f"{version.path} lacks some of the words of the model's analysis"
        )
    return _read_analyzer(version)


def _read_analyzer(version: Version) -> Analyzer:
    options = version.info["analysis"]["options"]
    word_counts = version.table("word_counts") if options["by_context"] else None
    analyzer = Analyzer(
        Lexicon(version.table("word_lists")), **options, word_counts=word_counts
    )
    if "segmenter" in version.schemas:
        return replace(analyzer, segmenter=LearnedSegmenter(version.table("segmenter")))
    return analyzer
