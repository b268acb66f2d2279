"""Expressions over raw text. Only CRLF, LF and a lone CR are treated as line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    element_at,
    lit,
    lower,
    replace,
    size,
    split,
    transform,
)

from topicloom.functions.arrays import bind_once

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def trim_blanks(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends, keeping full-width and non-breaking spaces."""
    return btrim(text, lit(_TRIM_CHARS))


def clean_word(entry: Column) -> Column:
    """Normalise a word list entry by trimming and lowercasing it."""
    return lower(trim_blanks(entry))


def split_lines(text: Column) -> Column:
    """Split text into lines, ignoring a final line break. Null or empty text yields no lines."""

    def drop_trailing_empty(lines: Column) -> Column:
        return F.slice(
            lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int")
        )

    return bind_once(
        _split_on_cr_lf(replace(text, lit("\r\n"), lit("\n"))), drop_trailing_empty
    )


def concat_lines(text: Column) -> Column:
    """Concatenate trimmed lines without a separator, rejoining words split across lines."""
    return concat_ws("", transform(_split_on_cr_lf(text), trim_blanks))


def join_lines_with_spaces(text: Column) -> Column:
    """Join untrimmed lines with one space after each, including the last."""
    return array_join(array_append(split_lines(text), ""), " ")


def _split_on_cr_lf(text: Column) -> Column:
    """Split on every CR and every LF. A single literal delimiter lets Spark skip regex matching."""
    return split(replace(coalesce(text, lit("")), lit("\r"), lit("\n")), "\n")
