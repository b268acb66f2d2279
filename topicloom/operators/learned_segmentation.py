"""A segmenter trained on pre-segmented documents, with out-of-vocabulary (OOV) word detection.

Spark counts word frequencies and each character's position tags (single, begin, middle, end). Han
runs are then segmented into their most likely word sequence, with every short span treated as an
OOV candidate. The frequency, length and character distributions of OOV words are estimated from
training words that are missing from the dictionary and occur in only one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    log,
    when,
)

from topicloom.functions.arrays import array_from_template
from topicloom.functions.tokens import drop_null_tokens
from topicloom.operators.cutting import UnknownWordModel, cut_with_new_words
from topicloom.operators.segmentation import segment_with_costs
from topicloom.operators.terms import DOC_KEY, explode_terms
from topicloom.operators.word_sets import WordSet
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    list_lengths,
    list_values,
    build_list_array,
    lengths_to_offsets,
)
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import read_current_table, publish_table

MAX_NEW_WORD_LENGTH = 6

# Pseudocount added to every known word, so dictionary words unseen in training can still match.
_WORD_CREDIT = 0.5
# A position tag is a column index into ``UnknownWordModel.tag_costs``: single, begin, middle, end.
_POSITION_TAG_SQL = "CASE WHEN length = 1 THEN 0 WHEN place = 0 THEN 1 WHEN place < length - 1 THEN 2 ELSE 3 END"
_N_TAGS = 4


class SegmentationAccuracy(NamedTuple):
    """Metrics against a reference segmentation, over all-Han word occurrences; ``None`` for 0/0.

    ``unseen_recall`` is the recall of multi-character words outside the segmenter's vocabulary.
    """

    precision: float | None
    recall: float | None
    f1: float | None
    unseen_recall: float | None
    n_supplied: int
    n_unseen: int


@dataclass(frozen=True, eq=False)
class LearnedSegmenter:
    """``words`` is a materialized ``(word, n, was_new)`` of Han training and dictionary words."""

    words: DataFrame

    @classmethod
    def learn(cls, documents: DataFrame, dictionary: WordSet) -> LearnedSegmenter:
        """Train on all ``(doc_id, tokens)`` rows, ignoring tokens that are not entirely Han."""
        word_counts = (
            explode_terms(documents, "tokens", "doc_id")
            .groupBy(col("term").alias("word"))
            .agg(
                F.count("*").alias("n"),
                (F.min("doc_id") == F.max("doc_id")).alias("is_lone"),
            )
        )
        words = word_counts.join(
            dictionary.table.withColumn("is_listed", lit(True)), "word", "full"
        )
        han_words = words.filter(col("word").rlike(r"\A\p{IsHan}++\z"))
        columns = [
            "word",
            "coalesce(n, 0) AS n",
            "is_listed IS NULL AND is_lone AS was_new",
        ]
        return cls(materialize(han_words.selectExpr(*columns)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedSegmenter:
        return cls(read_current_table(spark, f"{path}/segmenter"))

    def save(self, path: str) -> None:
        """Publish the trained model to ``<path>/segmenter``."""
        publish_table(self.words, f"{path}/segmenter")

    def segment(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Replace ``text`` with ``tokens``. Only Han runs differ from dictionary segmentation."""
        smoothed_count = col("n") + _WORD_CREDIT
        sums = F.sum(smoothed_count), F.sum(when(col("was_new"), col("n")))
        total, oov_total = (
            value + 1 for value in self.words.agg(*sums).fillna(0).first()
        )
        costs = self.words.select("word", log(total / smoothed_count).alias("cost"))
        segment_batch = partial(
            cut_with_new_words, spelling=self.spelling(math.log(total / oov_total))
        )
        return segment_with_costs(documents, costs, segment_batch, key)

    def spelling(self, oov_cost: float) -> UnknownWordModel:
        """Build the OOV cost model. It has one row per Han character, so Unicode bounds its size.

        Each tag's character distribution over OOV words is smoothed towards that over all words.
        """
        tagged = self.words.selectExpr(
            "was_new",
            "length(word) AS length",
            "posexplode(split(word, '')) AS (place, character)",
        ).withColumn("tag", expr(_POSITION_TAG_SQL))
        tag_counts = tagged.groupBy(F.ascii("character").alias("code")).agg(
            array_from_template("count_if(tag = {})", range(_N_TAGS)).alias("in_all"),
            array_from_template("count_if(tag = {} AND was_new)", range(_N_TAGS)).alias(
                "in_new"
            ),
        )
        codes, *counts = tag_counts.toArrow().sort_by("code").columns
        # Append a row of zeros for characters that do not occur in any word.
        padded = (np.append(list_values(column), [0] * _N_TAGS) for column in counts)
        all_counts, oov_counts = (values.reshape(-1, _N_TAGS) for values in padded)
        smoothed = oov_counts + len(all_counts) * (all_counts + 1) / (
            all_counts + 1
        ).sum(axis=0)
        lengths = range(1, MAX_NEW_WORD_LENGTH + 1)
        length_counts = self.words.agg(
            array_from_template("count_if(was_new AND length(word) = {})", lengths)
        )
        length_weights = np.array(length_counts.first()[0]) + 0.5 ** np.array(lengths)
        length_costs = oov_cost + np.log(length_weights.sum() / length_weights)
        return UnknownWordModel(
            codes.to_numpy(), np.log(smoothed.sum(axis=0) / smoothed), length_costs
        )

    def accuracy(self, documents: DataFrame) -> SegmentationAccuracy:
        """Concatenate and re-segment ``(doc_id, tokens)``, scoring against the original tokens."""
        return evaluate_segmentation(self.segment(concat_tokens(documents)), self.words)


def concat_tokens(documents: DataFrame) -> DataFrame:
    """Move the non-null ``tokens`` to ``supplied`` and concatenate them into ``text``."""
    reference = documents.withColumn("supplied", drop_null_tokens(col("tokens"))).drop(
        "tokens"
    )
    return reference.withColumn("text", array_join("supplied", ""))


def evaluate_segmentation(
    documents: DataFrame, known_words: DataFrame
) -> SegmentationAccuracy:
    """Score the predicted ``tokens`` against the ``supplied`` reference tokens of the same text.

    A reference word counts as recovered if a predicted token has the same start and end.
    """
    added_schema = "words array<string>, recovered array<boolean>, n_returned int"
    input_cols = ["supplied", "tokens"]
    compared = materialize(
        derive_columns(
            documents.select(input_cols),
            _compare_segmentations,
            added_schema,
            dropped=input_cols,
            sized_by="tokens",
            budget=1 << 18,
        )
    )
    is_unseen = isnull("is_known") & (length("word") > 1)
    counts = [col("n"), col("hits")]
    n_reference, n_correct, n_unseen, n_unseen_correct = (
        compared.select(inline(arrays_zip(col("words").alias("word"), "recovered")))
        .groupBy("word")
        .agg(F.count("*").alias("n"), count_if("recovered").alias("hits"))
        .join(known_words.select("word", lit(True).alias("is_known")), "word", "left")
        .agg(*map(F.sum, counts), *(F.sum(when(is_unseen, count)) for count in counts))
        .fillna(0)
        .first()
    )
    n_predicted = compared.agg(F.sum("n_returned")).first()[0] or 0
    ratios = [
        (n_correct, n_predicted),
        (n_correct, n_reference),
        (2 * n_correct, n_predicted + n_reference),
    ]
    ratios.append((n_unseen_correct, n_unseen))
    return SegmentationAccuracy(
        *(num / denom if denom else None for num, denom in ratios),
        n_reference,
        n_unseen,
    )


def _compare_segmentations(batch: pa.RecordBatch) -> Columns:
    offsets, words, spans = _extract_han_words(batch["supplied"])
    predicted_offsets, _, predicted_spans = _extract_han_words(batch["tokens"])
    return {
        "words": build_list_array(offsets, words),
        "recovered": build_list_array(offsets, np.isin(spans, predicted_spans)),
        "n_returned": np.diff(predicted_offsets),
    }


def _extract_han_words(
    token_lists: pa.ListArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return document offsets, the all-Han tokens they index, and packed (start, length) spans.

    Positions count only Han characters, since segmentation never drops or changes them.
    """
    tokens = token_lists.flatten()
    han_only = pc.replace_substring_regex(tokens, r"\P{Han}+", "")
    lengths = pc.utf8_length(han_only).to_numpy()
    is_han = (lengths > 0) & np.asarray(pc.equal(tokens, han_only))
    spans = lengths_to_offsets(lengths)[:-1] << 32 | lengths
    return (
        lengths_to_offsets(is_han)[lengths_to_offsets(list_lengths(token_lists))],
        tokens.filter(is_han),
        spans[is_han],
    )
