"""Dictionary-based word segmentation for unspaced Chinese and mixed-script text.

A dictionary within the broadcast limit is broadcast, so texts are segmented without a shuffle. A
larger one stays distributed: each document is joined to the dictionary words it contains and
segmented with those. Both strategies produce the same tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
)

from topicloom.operators.cutting import (
    TrieLevels,
    cut_cheapest,
    cut_leftovers,
    cut_longest,
    index_words,
)
from topicloom.operators.joins import lookup_join
from topicloom.operators.terms import DOC_KEY, explode_terms
from topicloom.operators.word_sets import WordSet
from topicloom.runtime.batches import Columns, derive_columns
from topicloom.runtime.limits import collect_if_small
from topicloom.runtime.storage import materialize

SegmentFn = Callable[[pa.Array, TrieLevels], pa.ListArray]

_BYTES_AT_A_TIME = 1 << 19
_HALF_WIDTH = "0123456789abcdefghijklmnopqrstuvwxyz"
_FULL_WIDTH = "０１２３４５６７８９ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ"
_FALLBACK_TOKEN_PATTERN = r"[a-z0-9\p{IsLatin}]+|\p{IsHan}"
_ENTITY_START_PATTERN = r"&(?=#?\w+;)"
_NON_HAN_PATTERN = (
    r"[\x00-\x{2e7f}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{ff00}-\x{ffef}]+"
)

# Smoothing pseudocounts for dictionary words and for out-of-vocabulary characters.
_WORD_PSEUDOCOUNT = 0.5
_UNKNOWN_PSEUDOCOUNT = 0.05
_NUMERAL_PROBABILITY = 0.001


def segment(
    documents: DataFrame,
    dictionary: WordSet | None = None,
    key: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Replace ``text`` with ``tokens`` using forward maximum matching (Wong and Chan, COLING 1996).

    Text is lowercased, and full-width letters and digits are normalized to ASCII. A run of Latin
    letters and digits is one token. Han runs are segmented left to right by longest dictionary
    match, falling back to single characters. All other characters are delimiters and are dropped.
    Null text produces no tokens.
    """
    if dictionary is None:
        normalized = translate(
            lower(coalesce("text", lit(""))), _FULL_WIDTH, _HALF_WIDTH
        )
        tokens = regexp_extract_all(normalized, lit(_FALLBACK_TOKEN_PATTERN), 0)
        return documents.withColumn("tokens", tokens).drop("text")
    return _segment_with_dictionary(documents, dictionary, cut_longest, key)


def extract_unmatched_spans(
    documents: DataFrame, dictionary: WordSet, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Replace ``text`` with ``tokens`` holding the spans where :func:`segment` matches no word.

    Each span is a maximal sequence of two or more consecutive characters within one Han run.
    """
    return _segment_with_dictionary(documents, dictionary, cut_leftovers, key)


def count_words(
    documents: DataFrame, dictionary: WordSet, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Materialize ``(word, count)`` for every dictionary word, using longest-match segmentation."""
    segmented = segment(documents.select(*key, "text"), dictionary, key)
    observed_counts = (
        explode_terms(segmented, "tokens").groupBy(col("term").alias("word")).count()
    )
    return materialize(
        dictionary.table.join(observed_counts, "word", "left").fillna({"count": 0})
    )


def segment_by_context(
    documents: DataFrame,
    dictionary: WordSet,
    key: Sequence[str] = DOC_KEY,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Segment like :func:`segment`, but resolve overlapping words with a unigram model.

    Each span of overlapping words is segmented to maximize the joint probability of its words, so a
    long match may be rejected if it leaves the following characters unmatched. Runs of Chinese
    numerals are not split, nor are decimals, versions, addresses and other alphanumeric sequences
    joined by punctuation. ``counts`` is the output of :func:`count_words` and is computed from
    ``documents`` by default.
    """
    texts = documents.withColumn(
        "text", regexp_replace("text", _ENTITY_START_PATTERN, " ")
    )
    if counts is None:
        counts = count_words(documents, dictionary, key)
    total = (counts.agg(F.sum(col("count") + _WORD_PSEUDOCOUNT)).first()[0] or 0) + 1
    costs = counts.select(
        "word", log(total / (col("count") + _WORD_PSEUDOCOUNT)).alias("cost")
    )

    unknown_cost = math.log(total / _UNKNOWN_PSEUDOCOUNT)
    numeral_cost = min(-math.log(_NUMERAL_PROBABILITY), math.log(total))
    segment_fn = partial(
        cut_cheapest, unknown_cost=unknown_cost, numeral_cost=numeral_cost
    )
    return segment_with_costs(texts, costs, segment_fn, key)


def segment_with_costs(
    texts: DataFrame, costs: DataFrame, cut: SegmentFn, key: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``tokens`` using the segmenter ``cut`` and a ``(word, cost)`` table."""
    local_costs = collect_if_small(costs)
    if local_costs is None:
        return _segment_with_join(texts, costs, cut, key)
    trie = index_words(local_costs["word"].to_pylist(), local_costs["cost"].to_numpy())
    return _segment_with_broadcast(texts, trie, cut)


def _segment_with_dictionary(
    documents: DataFrame, dictionary: WordSet, cut: SegmentFn, key: Sequence[str]
) -> DataFrame:
    if dictionary.words is None:
        return _segment_with_join(
            documents, dictionary.table.withColumn("cost", lit(1.0)), cut, key
        )
    return _segment_with_broadcast(documents, index_words(dictionary.words), cut)


def _segment_with_broadcast(
    documents: DataFrame, dictionary: TrieLevels, cut: SegmentFn
) -> DataFrame:
    broadcast_trie = documents.sparkSession.sparkContext.broadcast(dictionary)

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        return {"tokens": cut(batch["text"], broadcast_trie.value)}

    return _with_tokens(documents, segment_batch)


def _segment_with_join(
    documents: DataFrame, costs: DataFrame, cut: SegmentFn, key: Sequence[str]
) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words, word_costs = batch["_words"].flatten().flatten()
        return {
            "tokens": cut(
                batch["text"], index_words(words.to_pylist(), word_costs.to_numpy())
            )
        }

    with_words = documents.join(
        _find_candidate_words(documents, costs, key), list(key), "left"
    )
    return _with_tokens(with_words, segment_batch)


def _with_tokens(
    documents: DataFrame, cut: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    tokens_ddl = "tokens array<string>"
    drop_cols = ["text", "_words"]
    max_bytes = _BYTES_AT_A_TIME
    return derive_columns(
        documents, cut, tokens_ddl, dropped=drop_cols, sized_by="text", budget=max_bytes
    )


def _find_candidate_words(
    documents: DataFrame, costs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``(word, cost)`` entries whose word occurs in each document's text."""
    word_lengths = costs.agg(collect_set(length("word"))).first()[0]
    han_runs = explode_terms(documents, split("text", _NON_HAN_PATTERN), *key)
    ngrams = (
        han_runs.select(*key, split("term", "").alias("characters"))
        .withColumn("start", explode(expr("sequence(1, size(characters))")))
        .withColumn("length", explode(lit(word_lengths or [1])))
        .filter("start + length - 1 <= size(characters)")
        .select(
            *key, expr("array_join(slice(characters, start, length), '')").alias("word")
        )
    )
    return (
        lookup_join(ngrams, costs, "word", spread_by=key)
        .groupBy(*key)
        .agg(collect_set(struct("word", "cost")).alias("_words"))
    )
