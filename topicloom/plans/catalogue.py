"""Catalogue jobs: tag a corpus, and new documents later, with hundreds of fine-grained topics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from topicloom.lda.corpus import Corpus
from topicloom.lda.sparse import (
    SparseModel,
    SparseSettings,
    tag_documents,
    tag_new_documents,
    train_sparse,
)
from topicloom.plans.prediction import WORDS_PER_TOPIC
from topicloom.runtime.versions import VersionedFolder


class Catalogue(NamedTuple):
    """A trained model and its output tables.

    ``topic_words`` has ``(topic, rank, term, weight)``; ``tags`` has ``(doc_id, topic, share)``.
    """

    model: SparseModel
    topic_words: DataFrame
    tags: DataFrame


def catalogue_documents(
    documents: DataFrame,
    output: str,
    settings: SparseSettings = SparseSettings(),
    checkpoint_folder: str | None = None,
    resume: bool = False,
) -> Catalogue:
    """Train a sparse model on all terms of ``(doc_id, tokens)``, and tag every non-empty document.

    Writes the model to ``<output>/model`` and both tables to ``<output>/catalogue``. If ``resume``
    is set, training resumes from the latest checkpoint in ``checkpoint_folder``.
    """
    if resume and not checkpoint_folder:
        raise ValueError("resuming needs a checkpoint folder")
    spark = documents.sparkSession
    initial_model = SparseModel.load(spark, checkpoint_folder) if resume else None
    corpus = Corpus.from_tokens(documents.select("doc_id", "tokens"), drop_top=0)
    train_sparse(corpus, settings, checkpoint_folder, initial_model).save(output)
    model = SparseModel.load(spark, output)
    with VersionedFolder(spark, f"{output}/catalogue").publish() as version:
        version.write_table(model.top_terms(WORDS_PER_TOPIC), "topic_words")
        version.write_table(tag_documents(corpus, model), "tags")
    return Catalogue(model, version.table("topic_words"), version.table("tags"))


def tag_with_saved_catalogue(
    documents: DataFrame, catalogue_path: str, output: str
) -> DataFrame:
    """Tag ``(doc_id, tokens)`` using the model saved at ``catalogue_path``, without updating it.

    Publishes ``(doc_id, n_known, topic, share)`` to ``<output>/tags`` and returns it.
    """
    spark = documents.sparkSession
    tags = tag_new_documents(documents, SparseModel.load(spark, catalogue_path))
    with VersionedFolder(spark, f"{output}/tags").publish() as version:
        version.write_table(tags, "tags")
    return version.table("tags")
