"""Vectorised word segmentation over the code points of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.runtime.batches import build_list_array, lengths_to_offsets

# Chinese numerals, in both standard and financial forms.
HAN_NUMERALS = "〇零一二两三四五六七八九十百千万亿壹贰叁肆伍陆柒捌玖拾佰仟"

# A dictionary is stored as a trie with one level per prefix length. Each level holds its prefixes,
# encoded as the parent's index in the previous level and the last code point, and their costs.
# Prefixes that are not complete words have infinite cost.
TrieLevels = list[tuple[np.ndarray, np.ndarray]]
# Candidate words as (starts, lengths, costs). A scalar length or cost applies to all candidates.
WordCandidates = tuple[np.ndarray, np.ndarray | int, np.ndarray | float]

_CODE_BITS = 21
_TEXT_TERMINATOR = ord("\n")
_FULL_WIDTH_SHIFT = 0xFEE0
# The full-width comma is excluded because it separates clauses, even between two numbers.
_FULL_WIDTH_CONNECTORS = "[－．＠＿＆＋＃＇]"


class UnknownWordModel(NamedTuple):
    """Cost model for out-of-vocabulary (OOV) words.

    Attributes:
        codes: code points of the known characters, in ascending order.
        tag_costs: one row per known character, plus a final row for all others. The columns are
            the costs of the position tags: single, begin, middle and end.
        length_costs: the cost of an OOV word by length, starting at one character.
    """

    codes: np.ndarray
    tag_costs: np.ndarray
    length_costs: np.ndarray

    def readings(
        self, codes: np.ndarray, is_han: np.ndarray
    ) -> Iterator[WordCandidates]:
        """Yield a candidate for every Han span up to the maximum OOV word length."""
        rows = np.searchsorted(self.codes, codes)
        rows[np.append(self.codes, -1)[rows] != codes] = len(self.codes)
        single_costs, begin_costs, middle_costs, end_costs = self.tag_costs[rows].T
        starts = np.flatnonzero(is_han)
        yield starts, 1, self.length_costs[0] + single_costs[starts]
        prefix_costs = begin_costs[starts]
        for length, length_cost in enumerate(self.length_costs[1:], 2):
            in_run = is_han[starts + length - 1]
            starts = starts[in_run]
            prefix_costs = prefix_costs[in_run]
            yield starts, length, length_cost + prefix_costs + end_costs[
                starts + length - 1
            ]
            prefix_costs = prefix_costs + middle_costs[starts + length - 1]


def index_words(
    words: Sequence[str], costs: Sequence[float] | None = None
) -> TrieLevels:
    """Build a trie of the all-Han words. Other words cannot affect segmentation."""
    is_han = pc.match_substring_regex(pa.array(words, pa.string()), r"\A\p{Han}+\z")
    han_indices = np.flatnonzero(is_han.to_numpy(zero_copy_only=False))
    codes, offsets = _code_points(words)
    positions = offsets[han_indices]
    parents = np.zeros(len(han_indices), np.int64)
    active_costs = (
        np.ones(len(han_indices))
        if costs is None
        else np.asarray(costs, float)[han_indices]
    )
    levels = []
    while len(positions):
        prefixes, nodes = np.unique(
            parents << _CODE_BITS | codes[positions], return_inverse=True
        )
        is_end = codes[positions + 1] == _TEXT_TERMINATOR
        word_costs = np.full(len(prefixes), np.inf)
        word_costs[nodes[is_end]] = active_costs[is_end]
        levels.append((prefixes, word_costs))
        positions = positions[~is_end] + 1
        parents = nodes[~is_end]
        active_costs = active_costs[~is_end]
    return levels


def cut_longest(texts: pa.Array, dictionary: TrieLevels) -> pa.ListArray:
    """Segment Han runs by forward maximum matching, keeping Latin and digit runs intact."""
    text = _NormalisedText(texts)
    word_starts = _follow_steps(np.maximum(text.longest_words(dictionary), 1))
    return text.tokens(
        text.han & word_starts | _run_starts(text.latin), text.han | text.latin
    )


def cut_leftovers(texts: pa.Array, dictionary: TrieLevels) -> pa.ListArray:
    """Return the spans of two or more Han characters that :func:`cut_longest` leaves unmatched."""
    text = _NormalisedText(texts)
    lengths = text.longest_words(dictionary)
    is_unmatched = text.han & (lengths == 0) & _follow_steps(np.maximum(lengths, 1))
    in_span = is_unmatched & (np.roll(is_unmatched, 1) | np.roll(is_unmatched, -1))
    return text.tokens(_run_starts(in_span), in_span)


def cut_cheapest(
    texts: pa.Array, dictionary: TrieLevels, unknown_cost: float, numeral_cost: float
) -> pa.ListArray:
    """Segment Han runs by minimum total cost, keeping alphanumeric codes and numerals intact."""
    text = _NormalisedText(texts)
    text.codes[text.among(_FULL_WIDTH_CONNECTORS)] -= _FULL_WIDTH_SHIFT
    han_positions = np.flatnonzero(text.han)
    numeral_edges = np.flatnonzero(
        np.diff(text.among(f"[{HAN_NUMERALS}]"), prepend=False)
    )
    numeral_starts = numeral_edges[::2]
    numeral_lengths = np.diff(numeral_edges)[::2]
    candidates = [
        (han_positions, 1, unknown_cost),
        (numeral_starts, numeral_lengths, numeral_cost),
        *text.matches(dictionary),
    ]
    word_starts = _follow_steps(_min_cost_steps(len(text.codes), candidates))
    in_latin_token = text.latin | _find_connectors(text)
    return text.tokens(
        text.han & word_starts | _run_starts(in_latin_token), text.han | in_latin_token
    )


def cut_with_new_words(
    texts: pa.Array, dictionary: TrieLevels, spelling: UnknownWordModel
) -> pa.ListArray:
    """Segment Han runs by minimum cost over dictionary and OOV words, keeping other runs intact."""
    text = _NormalisedText(texts)
    candidates = [*spelling.readings(text.codes, text.han), *text.matches(dictionary)]
    word_starts = _follow_steps(_min_cost_steps(len(text.codes), candidates))
    return text.tokens(
        text.han & word_starts | _run_starts(text.latin), text.han | text.latin
    )


class _NormalisedText:
    """Concatenated, lowercased texts, with full-width letters and digits converted to ASCII."""

    def __init__(self, texts: pa.Array):
        codes, self.bounds = _code_points(
            [(text or "").lower() for text in texts.to_pylist()]
        )
        self.codes = codes.astype(np.intp)
        self._alphabet = np.union1d(
            np.flatnonzero(np.bincount(self.codes)), np.arange(128)
        )
        self._characters = pa.array(map(chr, self._alphabet.tolist()), pa.string())
        self.codes[self.among("[０-９ａ-ｚ]")] -= _FULL_WIDTH_SHIFT
        self.han = self.among(r"\p{Han}")
        self.latin = self.among(r"[\p{Latin}0-9]")

    def among(self, character_class: str) -> np.ndarray:
        """Return a mask of character class matches, testing each distinct character only once."""
        is_member = np.zeros(self._alphabet[-1] + 1, bool)
        is_member[self._alphabet] = pc.match_substring_regex(
            self._characters, character_class
        )
        return is_member.take(self.codes)

    def matches(
        self, dictionary: TrieLevels
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(starts, length, costs)`` for all dictionary matches, shortest first."""
        starts = np.flatnonzero(self.han)
        nodes = np.zeros(len(starts), np.int64)
        for depth, (prefixes, word_costs) in enumerate(dictionary):
            keys = nodes << _CODE_BITS | self.codes.take(starts + depth)
            children = _find_sorted_indices(prefixes, keys)
            matched = np.flatnonzero(children >= 0)
            if not len(matched):
                return
            starts = starts.take(matched)
            nodes = children.take(matched).astype(np.int64)
            costs = word_costs.take(nodes)
            word_indices = np.flatnonzero(costs < np.inf)
            yield starts.take(word_indices), depth + 1, costs.take(word_indices)

    def longest_words(self, dictionary: TrieLevels) -> np.ndarray:
        """Return the length of the longest dictionary word starting at each position, or 0."""
        lengths = np.zeros(len(self.codes), np.int32)
        for starts, length, _ in self.matches(dictionary):
            lengths[starts] = length
        return lengths

    def tokens(self, is_start: np.ndarray, in_token: np.ndarray) -> pa.ListArray:
        """Build each text's tokens from its ``in_token`` characters, splitting at ``is_start``."""
        positions = np.flatnonzero(in_token)
        token_starts = np.flatnonzero(is_start.take(positions))
        utf8 = (
            self.codes.take(positions)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        leading_bytes = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(leading_bytes.take(token_starts), len(utf8)).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(token_starts), pa.py_buffer(offsets), pa.py_buffer(utf8)
        )
        return build_list_array(
            np.searchsorted(positions.take(token_starts), self.bounds), words
        )


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points, with a line feed after each text, and the text offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _find_sorted_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index, or -1. Cost is driven by the number of keys, not of values."""
    if len(sorted_values) <= len(keys):
        return (
            pc.index_in(keys, value_set=pa.array(sorted_values))
            .fill_null(-1)
            .to_numpy()
        )
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def _run_starts(mask: np.ndarray) -> np.ndarray:
    return mask & ~np.roll(mask, 1)


def _follow_steps(steps: np.ndarray) -> np.ndarray:
    """Return a mask of the positions visited from 0 by advancing ``steps[i]`` at position i."""
    next_positions = np.arange(len(steps), dtype=np.int32) + steps
    visited = _find_forced_boundaries(next_positions)
    frontier = np.flatnonzero(visited[:-1] & (steps > 1))
    while len(frontier):
        frontier = next_positions.take(frontier)
        frontier = frontier[~visited.take(frontier)]
        visited[frontier] = True
    return visited[:-1]


def _find_forced_boundaries(reach: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries no word crosses, given each position's furthest word end.

    Every segmentation splits there, so the spans between them can be processed in parallel.
    """
    return np.append(True, np.maximum.accumulate(reach) == np.arange(1, len(reach) + 1))


def _min_cost_steps(size: int, candidates: Iterable[WordCandidates]) -> np.ndarray:
    """Return the first word's length on the min-cost path from each position to its span's end."""
    starts, lengths, costs = map(
        np.concatenate, zip(*(np.broadcast_arrays(*c) for c in candidates))
    )
    reach = np.arange(1, size + 1)
    np.maximum.at(reach, starts, starts + lengths)
    is_boundary = _find_forced_boundaries(reach)
    distance_to_end = (
        np.flatnonzero(is_boundary)[np.cumsum(is_boundary)[starts]] - starts
    )
    order = np.argsort(distance_to_end, kind="stable")

    suffix_costs = np.full(size + 1, np.inf)
    steps = np.ones(size, np.int64)
    for indices in np.split(order, np.flatnonzero(np.diff(distance_to_end[order])) + 1):
        start, length = starts[indices], lengths[indices]
        path_costs = costs[indices] + np.where(
            is_boundary[start + length], 0, suffix_costs[start + length]
        )
        np.minimum.at(suffix_costs, start, path_costs)
        np.maximum.at(steps, start, length * (path_costs == suffix_costs[start]))
    return steps


def _find_connectors(text: _NormalisedText) -> np.ndarray:
    """Flag the punctuation in tokens like ``3.14``, ``1,000``, ``a@b.org``, ``x-2`` and ``c++``."""

    def peek(mask: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(mask, -offset)

    latin, digit = text.latin, text.among("[0-9]")
    infix = text.among(r"[-.@_&+#']") & peek(latin, -1) & peek(latin, 1)
    three_digits = peek(digit, 1) & peek(digit, 2) & peek(digit, 3) & ~peek(digit, 4)
    thousands_separator = text.among(",") & peek(digit, -1) & three_digits
    symbol = text.among("[+#]")
    suffix = symbol & peek(latin & ~digit, -1) & ~peek(latin, -2)
    return infix | thousands_separator | suffix | (symbol & peek(suffix, -1))
