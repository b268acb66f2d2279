"""Tokenize raw text for training and scoring."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    lower,
    posexplode,
    size,
    transform,
)

from topicloom.functions.text import concat_lines, split_lines
from topicloom.functions.tokens import (
    INTEGER_PATTERN,
    alternate_flags,
    drop_flagged,
    drop_stop_words,
    follows_number,
    join_flagged,
    drop_null_tokens,
)
from topicloom.operators.cutting import HAN_NUMERALS
from topicloom.operators.learned_segmentation import LearnedSegmenter
from topicloom.operators.segmentation import count_words, segment, segment_by_context
from topicloom.operators.terms import DOC_KEY
from topicloom.operators.vocabulary import vectorize
from topicloom.operators.word_sets import MAIN, MEASURE, STOP, USER, Lexicon, WordSet
from topicloom.runtime.storage import materialize

NUMBER_PATTERN = f"[0-9][0-9,.]*|[{HAN_NUMERALS}]+"


@dataclass(frozen=True)
class Analyzer:
    """Tokenize ``text`` into ``tokens`` using a project's settings. Other columns pass through.

    Attributes:
        lexicon: the dictionaries, measure words and stop word lists.
        mend_lines: concatenate lines without a separator; otherwise line breaks separate words.
        by_context: resolve overlapping words by likelihood instead of longest match.
        use_stop_lists: also remove words in the lexicon's stop word lists.
        distinct: deduplicate tokens within each document, keeping the first occurrence.
        word_counts: word frequencies for context-based segmentation; see :meth:`fitted_to`.
        segmenter: optional trained segmenter that replaces dictionary-based segmentation.
    """

    lexicon: Lexicon
    mend_lines: bool = True
    by_context: bool = False
    use_stop_lists: bool = False
    distinct: bool = True
    word_counts: DataFrame | None = None
    segmenter: LearnedSegmenter | None = None

    def __post_init__(self) -> None:
        if self.by_context and self.segmenter:
            raise ValueError("texts are cut either by context or by a learnt segmenter")

    def with_word_lists(self, lexicon: Lexicon, kinds: Sequence[str]) -> Analyzer:
        """Return a copy with the given ``kinds`` of word list replaced by those in ``lexicon``.

        Counts for existing words are preserved.
        """
        is_replaced = col("kind").isin(*kinds)
        entries_df = self.lexicon.lines.filter(~is_replaced).union(
            lexicon.lines.filter(is_replaced)
        )
        merged_lexicon = Lexicon(entries_df.withColumnRenamed("word", "entry"))
        counts_df = self.word_counts
        if counts_df is not None:
            dictionary_df = merged_lexicon.words(MAIN, USER, MEASURE).table
            counts_df = materialize(
                dictionary_df.join(counts_df, "word", "left").fillna({"count": 0})
            )
        return replace(self, lexicon=merged_lexicon, word_counts=counts_df)

    def fitted_to(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> Analyzer:
        """Fit word counts on a corpus if needed, so later documents are tokenized independently."""
        if not self.by_context or self.word_counts is not None:
            return self
        counts_df = count_words(
            self._mended(documents), self.lexicon.words(MAIN, USER, MEASURE), key
        )
        return replace(self, word_counts=counts_df)

    def words(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Segment text into tokens in reading order, merging each number with its measure word."""
        documents = self._mended(documents)
        measure_words = self.lexicon.words(MEASURE)
        if self.by_context:
            dictionary = self.lexicon.words(MAIN, USER, MEASURE)
            segmented_df = segment_by_context(
                documents, dictionary, key, self.word_counts
            )
            return _merge_measure_words(
                segmented_df, measure_words, key, NUMBER_PATTERN
            )
        if self.segmenter:
            segmented_df = self.segmenter.segment(documents, key)
        else:
            segmented_df = segment(documents, self.lexicon.words(MAIN, USER), key)
        return _merge_measure_words(segmented_df, measure_words, key, INTEGER_PATTERN)

    def analyze_counting(
        self, documents: DataFrame, key: Sequence[str] = DOC_KEY
    ) -> DataFrame:
        """Tokenize as in :meth:`analyze` and add ``n_words``, the distinct word count.

        The count includes built-in stop words.
        """
        tokens_df = self.words(documents, key)
        if self.use_stop_lists:
            tokens_df = drop_listed_words(tokens_df, self.lexicon.words(STOP), key)
        tokens = col("_distinct" if self.distinct else "tokens")
        return (
            tokens_df.withColumn("_distinct", array_distinct("tokens"))
            .withColumns(
                {"tokens": drop_stop_words(tokens), "n_words": size("_distinct")}
            )
            .drop("_distinct")
        )

    def analyze(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Return model-ready tokens. Documents must be unique by ``key``."""
        return self.analyze_counting(documents, key).drop("n_words")

    def for_scoring(
        self, documents: DataFrame, vocabulary: DataFrame, key: Sequence[str] = DOC_KEY
    ) -> DataFrame:
        """Return scoring input: tokens if ``distinct``, else count vectors over ``vocabulary``."""
        tokens_df = self.analyze(documents, key)
        return (
            tokens_df
            if self.distinct
            else vectorize(tokens_df, vocabulary, binary=False)
        )

    def _mended(self, documents: DataFrame) -> DataFrame:
        if self.mend_lines:
            return documents.withColumn("text", concat_lines(col("text")))
        return documents


def merge_quantities(
    documents: DataFrame, measure_words: WordSet, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Merge an integer and the following measure word into one token, such as 17 and 日.

    Null tokens are dropped first. Merging runs left to right, and each token is merged at most once.
    """
    cleaned_df = documents.withColumn("tokens", drop_null_tokens(col("tokens")))
    return _merge_measure_words(cleaned_df, measure_words, key, INTEGER_PATTERN)


def drop_listed_words(
    documents: DataFrame, stop_words: WordSet, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Remove tokens whose lowercase form is in ``stop_words``, preserving case and order."""
    lowercase_tokens = transform("tokens", lambda token: lower(token))
    flagged_df = stop_words.flag(documents, lowercase_tokens, "_is_listed", key)
    filtered_tokens = drop_flagged(col("tokens"), col("_is_listed"))
    return flagged_df.withColumn("tokens", filtered_tokens).drop("_is_listed")


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per line, adding a 1-based ``line_no``."""
    other_cols = documents.drop("text").columns
    lines_df = documents.select(
        *other_cols, posexplode(split_lines(col("text"))).alias("place", "text")
    )
    return lines_df.select(*other_cols, (col("place") + 1).alias("line_no"), "text")


def _merge_measure_words(
    documents: DataFrame,
    measure_words: WordSet,
    key: Sequence[str],
    number_pattern: str,
) -> DataFrame:
    tokens = col("tokens")
    merge_flags = follows_number(tokens, col("_is_measure"), number_pattern)
    # Merges can only overlap if a measure word is itself a number.
    if measure_words.words is None or any(
        re.fullmatch(number_pattern, word) for word in measure_words.words
    ):
        merge_flags = alternate_flags(merge_flags)
    flagged_df = measure_words.flag(documents, tokens, "_is_measure", key)
    return flagged_df.withColumn("tokens", join_flagged(tokens, merge_flags)).drop(
        "_is_measure"
    )
