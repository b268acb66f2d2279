"""Train one ``em`` model per document group, for any number and size of groups.

Small groups are each fitted entirely within one task, which avoids a Spark job per iteration. Large
groups are partitioned by document across the cluster and fitted together in shared passes. Both
strategies use the same initial masses and update rule, so they produce the same model.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, isnull, pmod, size, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from topicloom.functions.tokens import distinct_tokens
from topicloom.lda.bags import Bags
from topicloom.lda.corpus import Corpus, store_vectors
from topicloom.lda.em import GROUP_COLUMN, EmUpdateRule
from topicloom.lda.exchange import select_run_class
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import EM, LdaSettings
from topicloom.lda.sums import TermSums
from topicloom.lda.updates import normalize_rows
from topicloom.operators.joins import lookup_join, union_all
from topicloom.operators.lookup import find_terms
from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.terms import explode_terms
from topicloom.operators.vocabulary import number_terms
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    output_schema,
    to_record_batch,
)
from topicloom.runtime.limits import broadcast_bytes, group_entries
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder, publish_table

_PIECE_ENTRIES = 1 << 20


def train_per_group(
    documents: DataFrame, group: str, settings: LdaSettings
) -> DataFrame:
    """Train one model per value of the ``group`` column and return ``(group, term, n, mass)``.

    Null values form their own group. Term counts are binary per document, and no terms are pruned.
    """
    settings.require(EM, "training per group")
    spark = documents.sparkSession
    terms = distinct_tokens(col("tokens")).alias("tokens")
    # Wrap the group in a struct to make the join key null-safe.
    keyed_docs = documents.select("doc_id", struct(group).alias("_key"), terms)
    keyed_docs = materialize(keyed_docs).where("size(tokens) > 0")
    group_sizes = keyed_docs.groupBy("_key").agg(F.sum(size("tokens")).alias("entries"))
    large_groups = group_sizes.where(col("entries") > group_entries(spark))
    n_large_groups = large_groups.count()
    if not n_large_groups:
        return _train_in_tasks(keyed_docs, group, settings)

    large_groups = add_global_row_number(large_groups, ["_key"], GROUP_COLUMN)
    indexed_docs = lookup_join(
        keyed_docs, large_groups, "_key", "left", spread_by=["doc_id"]
    )
    results = [
        _train_in_tasks(indexed_docs.where(isnull(GROUP_COLUMN)), group, settings)
    ]
    # Each task needs every group's topic totals, so limit how many groups are trained together.
    batch_size = max(1, broadcast_bytes(spark) // (8 * settings.k))
    salt = pmod(xxhash64("doc_id"), ceil(col("entries") / _PIECE_ENTRIES)).alias(
        "piece"
    )
    for offset in range(0, n_large_groups, batch_size):
        rebased_docs = indexed_docs.select(
            "doc_id", (col(GROUP_COLUMN) - offset).alias(GROUP_COLUMN), salt, "tokens"
        )
        fitted = _train_in_passes(
            rebased_docs.where(col(GROUP_COLUMN).between(0, batch_size - 1)), settings
        )
        keyed_terms = lookup_join(
            fitted.withColumn(GROUP_COLUMN, col(GROUP_COLUMN) + offset),
            large_groups,
            GROUP_COLUMN,
            spread_by=["term"],
        )
        results.append(keyed_terms.select("_key.*", "term", "n", "mass"))
    return union_all(results)


def save_group_models(
    terms: DataFrame, group: str, settings: LdaSettings, path: str
) -> DataFrame:
    """Save all group models as one table clustered by group, and return the saved table."""
    clustered = terms.sortWithinPartitions(group)
    return publish_table(clustered, path, group=group, settings=asdict(settings))


def load_group_model(spark: SparkSession, path: str, group_value: object) -> TopicModel:
    """Load one group's saved model, ready to score documents."""
    version = VersionedFolder(spark, path).current()
    group = version.info["group"]
    terms = version.table().where(col(group).eqNullSafe(group_value)).drop(group)
    return TopicModel.from_terms(
        LdaSettings(**version.info["settings"]), number_terms(terms)
    )


def _train_in_tasks(
    keyed_docs: DataFrame, group: str, settings: LdaSettings
) -> DataFrame:
    documents = keyed_docs.select("_key.*", "doc_id", "tokens")
    schema = output_schema(
        documents.select(group), "term string, n bigint, mass array<double>"
    )
    arrow_schema = to_arrow_schema(schema)
    rule = EmUpdateRule([settings])

    def fit_group(table: pa.Table) -> pa.Table:
        tokens = table.sort_by("doc_id")["tokens"].combine_chunks()
        terms = tokens.flatten().unique().sort()
        term_ids = pc.index_in(tokens.flatten(), value_set=terms).to_numpy()
        term_counts = np.bincount(term_ids)
        lengths = list_lengths(tokens)
        mass = _starting_masses(terms, term_counts, settings)
        offsets = lengths_to_offsets(lengths)
        topic_counts = np.outer(lengths, np.full(settings.k, 1 / settings.k))
        for _ in range(settings.iterations):
            bags = Bags(offsets, term_ids, np.ones(len(term_ids)), rule.smoothed(mass))
            totals = np.tile(
                rule.smoothed(topic_counts.sum(axis=0), len(term_counts)),
                (len(lengths), 1),
            )
            sums = TermSums(bags.head)
            topic_counts, _ = rule.update(bags, topic_counts, totals, sums)
            mass = sums.finish()
        columns = {
            group: pa.repeat(table[group][0], len(term_counts)),
            "term": terms,
            "n": term_counts,
            "mass": mass,
        }
        return pa.table(to_record_batch(columns, arrow_schema))

    return documents.groupBy(group).applyInArrow(fit_group, schema)


def _build_grouped_corpus(documents: DataFrame) -> Corpus:
    """Vectorize documents using a vocabulary with one row per group and term.

    The vocabulary grows with the number of groups, and each task needs only a small subset. Instead
    of broadcasting it, join each salted bucket (``piece``) of a group to the ids of its own terms.
    """
    entries = explode_terms(documents, "tokens", GROUP_COLUMN, "piece")
    bucket_counts = materialize(entries.groupBy(GROUP_COLUMN, "piece", "term").count())
    term_counts = bucket_counts.groupBy(GROUP_COLUMN, "term").agg(
        F.sum("count").alias("n")
    )
    indexed_terms = add_global_row_number(
        term_counts, [desc("n"), GROUP_COLUMN, "term"], "term_id"
    )
    vocabulary = indexed_terms.withColumn("term_id", col("term_id").cast("int"))
    term_ids = bucket_counts.join(
        vocabulary.hint("merge"), [GROUP_COLUMN, "term"]
    ).drop("count", "n")
    schema = output_schema(
        documents.select("doc_id", GROUP_COLUMN), "indices array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def vectorize_bucket(bucket: pa.Table, terms: pa.Table) -> pa.Table:
        columns = {name: bucket[name].combine_chunks() for name in bucket.column_names}
        terms = terms.sort_by("term_id")
        offsets, rows, _ = find_terms(columns["tokens"], terms["term"])
        indices = build_list_array(offsets, terms["term_id"].to_numpy()[rows])
        return pa.table(to_record_batch({**columns, "indices": indices}, arrow_schema))

    buckets = documents.groupBy(GROUP_COLUMN, "piece").cogroup(
        term_ids.groupBy(GROUP_COLUMN, "piece")
    )
    vectors, n_entries = store_vectors(buckets.applyInArrow(vectorize_bucket, schema))
    return Corpus(vectors, vocabulary, vocabulary.count(), n_entries)


def _train_in_passes(documents: DataFrame, settings: LdaSettings) -> DataFrame:
    """Train groups in shared passes. Their term ids are disjoint, so they share one matrix."""
    corpus = _build_grouped_corpus(documents)
    vocab_sizes = (
        corpus.vocabulary.groupBy(GROUP_COLUMN)
        .count()
        .toArrow()
        .sort_by(GROUP_COLUMN)["count"]
        .to_numpy()
    )

    def init_masses(batch: pa.RecordBatch) -> Columns:
        return {
            "mass": _starting_masses(batch["term"], batch["n"].to_numpy(), settings)
        }

    terms = corpus.vocabulary.select("term_id", "term", "n")
    mass_schema = "mass array<double>"
    masses = derive_columns(
        terms, init_masses, mass_schema, dropped=[], sized_by="term", budget=1 << 16
    )
    run_class = select_run_class([settings], corpus.width, corpus.vectors)
    matrix = run_class.starting_matrix(masses, corpus.width, settings.k)
    with run_class(
        [settings], corpus.vocabulary, matrix, corpus.vectors, group_widths=vocab_sizes
    ) as run:
        for _ in range(settings.iterations):
            run.step()
        matrix = run.matrix.stored()
    return matrix.with_mass(corpus.vocabulary).select(GROUP_COLUMN, "term", "n", "mass")


def _starting_masses(
    terms: pa.Array, term_counts: np.ndarray, settings: LdaSettings
) -> np.ndarray:
    """Randomly split each term's count across topics, determined only by its text and the seed."""
    keys = (f"{settings.seed}:{term}".encode() for term in terms.to_pylist())
    hash_bytes = b"".join(hashlib.shake_128(key).digest(4 * settings.k) for key in keys)
    uniform = (np.frombuffer(hash_bytes, "<u4").reshape(-1, settings.k) + 0.5) / (
        1 << 32
    )
    return term_counts[:, None] * normalize_rows(-np.log(uniform))
