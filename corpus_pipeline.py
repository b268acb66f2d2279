"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``. ``docs`` is the previous stage's output, and ``sf_dir``
is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages but
the last filter ``docs`` and preserve its columns, regardless of their names. Rows are evaluated on
their full text, so null and duplicate ids are supported. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm import decontamination, quality, queries, simhash, toxicity
from topicloom.runtime.batches import spread
from topicloom.runtime.session import build_session
from topicloom.runtime.storage import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and empty texts are non-toxic."""
    return toxicity.drop_toxic(
        spread(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5, including null, empty and blank texts."""
    return quality.drop_low_quality(
        spread(docs), queries.train_quality_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts with no words form a cluster."""
    return simhash.drop_near_duplicates(spread(docs), shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Texts with no words are kept."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(spread(docs), benchmark_df, window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Treat null as empty."""
    return queries.encode_with_digests(spread(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's output to the shared directory.

    A stage's scratch tables are deleted once its output is written. Intermediate outputs are
    deleted at the end; the final output is kept because the returned DataFrame reads from it.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_path = scratch_path(spark, "pipeline")
    with scratch_scope(spark):
        stage_paths = [
            *(scratch_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), path in zip(STAGES, stage_paths):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
