"""Expressions over token lists. Tokens are compared exactly; null lists are treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
    zip_with,
)

from topicloom.functions.arrays import bind_once

# The built-in stop words: common Chinese function words, then a space, punctuation and "null".
STOP_WORDS = (
    *"的 我们 要 自己 之 将 后 应 到 某 个 是 位 新 一 两".split(),
    *"中 或 有 更 好 了 在 和 等 也 上 只有 没有 就 为".split(),
    *(" ", ",", ".", "“", "”", "。", "null"),
)

INTEGER_PATTERN = "[0-9]+"


def drop_null_tokens(tokens: Column) -> Column:
    """Remove null tokens, preserving order."""
    return coalesce(array_compact(tokens), array().cast("array<string>"))


def distinct_tokens(tokens: Column) -> Column:
    """Deduplicate tokens and remove nulls, preserving the order of first occurrence."""
    return drop_null_tokens(array_distinct(tokens))


def is_stop_word(token: Column) -> Column:
    return token.isin(*STOP_WORDS)


def drop_stop_words(tokens: Column) -> Column:
    """Remove nulls and built-in stop words, preserving order and duplicates."""
    filtered_tokens = F.filter(tokens, lambda token: ~is_stop_word(token))
    return coalesce(filtered_tokens, array().cast("array<string>"))


def drop_flagged(tokens: Column, flags: Column) -> Column:
    """Return the non-null tokens whose corresponding flag is false."""
    return drop_null_tokens(
        zip_with(tokens, flags, lambda token, flag: when(~flag, token))
    )


def follows_number(
    tokens: Column, flags: Column, number_pattern: str = INTEGER_PATTERN
) -> Column:
    """Keep a flag set only if the preceding token fully matches ``number_pattern``."""

    def mask_flags(tokens: Column) -> Column:
        def is_flagged_after_number(flag: Column, i: Column) -> Column:
            return (
                flag & (i > 0) & get(tokens, i - 1).rlike(rf"\A(?:{number_pattern})\z")
            )

        return transform(flags, is_flagged_after_number)

    return bind_once(tokens, mask_flags)


def alternate_flags(flags: Column) -> Column:
    """Clear every second flag in each run of consecutive true flags."""
    bits = array_join(flags.cast("array<int>").cast("array<string>"), "")
    alternating_bits = replace(bits, lit("11"), lit("10"))
    return regexp_extract_all(alternating_bits, lit("."), 0).cast("array<boolean>")


def join_flagged(tokens: Column, flags: Column) -> Column:
    """Merge each flagged token into the preceding one. Adjacent tokens must not both be flagged."""

    def merge_tokens(tokens: Column, flags: Column) -> Column:
        def concat_if_flagged(token: Column, i: Column) -> Column:
            return when(flags[i], concat(tokens[i - 1], token)).otherwise(token)

        return F.filter(
            transform(tokens, concat_if_flagged), lambda _, i: ~flags[i + 1]
        )

    padded_flags = array_append(flags, False)
    return bind_once(
        tokens,
        lambda tokens: bind_once(
            padded_flags, lambda flags: merge_tokens(tokens, flags)
        ),
    )
