"""Word sets for membership tests on token arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
)

from topicloom.functions.text import clean_word
from topicloom.operators.joins import lookup_join
from topicloom.operators.terms import DOC_KEY
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
)
from topicloom.runtime.limits import collect_if_small

MAIN = "main"
USER = "user"
STOP = "stop"
MEASURE = "measure"

_MAX_INLINE_WORDS = 5_000


@dataclass(frozen=True)
class WordSet:
    """A table of distinct ``word`` values, also collected to a driver-side list if small enough."""

    table: DataFrame
    words: list[str] | None

    @classmethod
    def of(cls, table: DataFrame) -> WordSet:
        distinct_words = table.select("word").dropna().distinct()
        collected = collect_if_small(distinct_words)
        return cls(
            distinct_words, None if collected is None else collected["word"].to_pylist()
        )

    def without(self, other: WordSet) -> WordSet:
        table = self.table.subtract(other.table)
        if self.words is None or other.words is None:
            return WordSet.of(table)
        return WordSet(table, sorted(set(self.words) - set(other.words)))

    def mark(self, df: DataFrame, word: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's ``word`` is in the set."""
        members = self.table.select(
            col("word").alias("_word"), lit(True).alias(output_col)
        )
        joined = lookup_join(
            df.withColumn("_word", word), members, "_word", "left", spread_by=df.columns
        )
        return joined.select(*df.columns, col(output_col).isNotNull().alias(output_col))

    def flag(
        self,
        documents: DataFrame,
        tokens: Column,
        output_col: str,
        key_cols: Sequence[str] = DOC_KEY,
    ) -> DataFrame:
        """Add a boolean array ``output_col`` indicating which ``tokens`` are in the set.

        Small sets are inlined in the expression as a hash set, and larger ones are broadcast. Only
        sets above the broadcast limit need a shuffle: they are joined to the exploded tokens, and
        the flags are joined back on ``key_cols``, which must uniquely identify a document.
        """
        if self.words is not None and len(self.words) <= _MAX_INLINE_WORDS:
            literals = ", ".join(map(_string_sql, self.words))
            predicate = f"token IN ({literals})" if literals else "false"
            flags = expr(f"transform(`{output_col}`, token -> {predicate})")
            return documents.withColumn(output_col, tokens).withColumn(
                output_col, flags
            )
        if self.words is not None:
            return self._flag_in_rows(
                documents.withColumn(output_col, tokens), output_col
            )

        exploded = documents.select(
            *key_cols, posexplode(tokens).alias("position", "word")
        )
        members = self.table.withColumn("listed", lit(True))
        indexed_flag = struct("position", col("listed").isNotNull().alias("listed"))
        flags_df = (
            lookup_join(exploded, members, "word", "left", spread_by=key_cols)
            .groupBy(*key_cols)
            .agg(sort_array(collect_list(indexed_flag)).listed.alias(output_col))
        )
        return documents.join(flags_df, list(key_cols), "left")

    def _flag_in_rows(self, documents: DataFrame, col_name: str) -> DataFrame:
        broadcast_words = documents.sparkSession.sparkContext.broadcast(
            pa.array(self.words, pa.string())
        )

        def flag_batch(batch: pa.RecordBatch) -> Columns:
            is_member = pc.is_in(batch[col_name].flatten(), broadcast_words.value)
            return {
                col_name: build_list_array(
                    lengths_to_offsets(list_lengths(batch[col_name])), is_member
                )
            }

        # Each call rebuilds the hash set, so batch at least as many tokens as words to amortize it.
        added_schema = f"`{col_name}` array<boolean>"
        budget = max(1 << 18, 2 * len(self.words))
        return derive_columns(
            documents,
            flag_batch,
            added_schema,
            dropped=[],
            sized_by=col_name,
            budget=budget,
        )


class Lexicon:
    """A project's word lists, built from one ``(file_name, kind, entry)`` row per input line.

    The kinds are ``main`` (the dictionary), ``user`` (domain words), ``stop`` and ``measure``.
    """

    def __init__(self, lines: DataFrame):
        word = nullif(clean_word(col("entry")), lit(""))
        self.lines = lines.select("file_name", "kind", word.alias("word"))
        self.entries = self.lines.dropna(subset="word")

    def summary(self) -> DataFrame:
        """Count the entries and distinct source files for each ``(kind, word)``."""
        return self.entries.groupBy("kind", "word").agg(
            count("*").alias("n_entries"), count_distinct("file_name").alias("n_files")
        )

    def words(self, *kinds: str) -> WordSet:
        """Return the words of the given kinds as a single set."""
        table = self.entries.filter(col("kind").isin(*kinds)).select("word")
        if self._local is None:
            return WordSet.of(table)
        words = self._local.filter(pc.field("kind").isin(kinds))["word"]
        return WordSet(table.distinct(), words.unique().to_pylist())

    @cached_property
    def _local(self) -> pa.Table | None:
        return collect_if_small(self.entries.select("kind", "word"))


def _string_sql(word: str) -> str:
    """Return a SQL string literal, hex-encoding non-alphanumeric words to avoid escaping issues."""
    return (
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
    )
