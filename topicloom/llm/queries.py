"""Predefined reports that take ``(spark, data_dir)`` and apply an operator to a whole table.

Tables are read from ``<data_dir>/<name>.parquet``: ``documents(doc_id, text)``, ``labels(doc_id,
quality, toxic)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding)``. Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from topicloom.llm import byte_bpe, quality, toxicity, warc
from topicloom.llm.decontamination import measure_contamination
from topicloom.llm.embedding_dedup import cluster_embeddings
from topicloom.llm.lexical_index import LexicalIndex
from topicloom.llm.licence_notices import NOTICES
from topicloom.llm.licences import scan_licences
from topicloom.llm.main_text import extract_main_text
from topicloom.llm.positional_index import PositionalIndex
from topicloom.llm.pretokens import resolve_tokenizer_path
from topicloom.llm.simhash import cluster_by_simhash
from topicloom.llm.token_files import read_token_files, write_token_files
from topicloom.llm.vector_index import VectorIndex
from topicloom.runtime.batches import spread
from topicloom.runtime.storage import scratch_path, scratch_scope

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Phrases that identify a licence family without specifying a version, keyed by label.
BASE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the positions of ``BASE_PHRASES`` matches."""
    notices = [
        *((label, f"{{{phrase}}}") for label, phrase in BASE_PHRASES.items()),
        *NOTICES,
    ]
    scanned = scan_licences(_read_texts(spark, data_dir), notices)
    base_matches = F.filter("matches", lambda match: match["label"].isin(*BASE_PHRASES))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _concat_sorted_distinct(col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate payloads, and report the records read back."""
    pages = spread(read_table(spark, data_dir, "pages"))
    path = scratch_path(spark, "deduplicated")
    with scratch_scope(spark):
        raw_archives = warc.write_archives(pages, scratch_path(spark, "captured"))
        archives = warc.deduplicate_archives(raw_archives, path)
    refers_to = when(col("record_type") == "revisit", col("original.page_id"))
    return warc.resolve_revisits(warc.read_records(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, quality.QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, toxicity.TOXICITY_THRESHOLD)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back to report each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE), path
    )
    tokens = read_token_files(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links at cosine similarity 0.95, its cluster, and whether it is kept."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    return encode_with_digests(_read_texts(spark, data_dir)).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    index = PositionalIndex.build(
        _read_texts(spark, data_dir), scratch_path(spark, "index")
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_concat_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(_read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(
        _read_texts(spark, data_dir), scratch_path(spark, "index")
    )
    return index.search(read_table(spark, data_dir, "benchmark"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest other vectors for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(spread(vectors), scratch_path(spark, "index"))
    return index.search(vectors.filter("vec_id % 100 = 0"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    documents = read_table(spark, data_dir, "documents")
    return quality.train_quality(
        documents, _read_training_labels(spark, data_dir, "quality")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    documents = read_table(spark, data_dir, "documents")
    return toxicity.train_toxicity(
        documents, _read_training_labels(spark, data_dir, "toxic")
    )


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`` using the default vocabulary."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return byte_bpe.encode_and_decode(documents.select("doc_id", "text"), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _is_held_out() -> Column:
    """Return a predicate matching the third of document ids held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _concat_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
