"""Licence notice detection using a positional index of each notice's rarest words.

The index maps each key phrase's anchor (its highest-IDF word) to its template and position. A
text's words are looked up in the index, and a template is a candidate only where all its postings
agree on a start position. Key phrases are then matched exactly, and the remaining words are scored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicloom.llm.columns import with_text_columns
from topicloom.llm.licence_notices import NOTICES
from topicloom.llm.postings import Postings
from topicloom.llm.texts import Texts
from topicloom.runtime.batches import Columns, build_list_array


def scan_licences(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_score: float = 0.75,
    slop: int = 3,
) -> DataFrame:
    """Scan each full ``text`` and add or overwrite the ``n_words`` and ``matches`` columns.

    ``notices`` are ``(label, template)`` pairs with key phrases in braces. Each match has a
    ``label``, the zero-based ``word`` index where its first key phrase starts, and a ``score``:
    the IDF-weighted fraction of template words found within ``slop`` words of their expected
    position. Matches are sorted by position, with ties broken by the order of ``notices``.

    Null or empty text has no words and no matches. Rows are scanned independently, so ids,
    duplicates and other columns have no effect. Empty input produces empty output.
    """
    index = _NoticeIndex(notices, min_score, slop)
    schema = "n_words bigint, matches array<struct<label: string, word: bigint, score: double>>"
    return with_text_columns(documents, index.scan, schema, batch_bytes=2 << 20)


@dataclass(frozen=True)
class _Template:
    """A notice encoded as term ids, with the position ranges of its key phrases."""

    words: np.ndarray
    phrases: list[range]


class _NoticeIndex:
    def __init__(self, notices: Sequence[tuple[str, str]], min_score: float, slop: int):
        self._min_score, self._slack = min_score, slop
        self._labels = pa.array([label for label, _ in notices], pa.string())
        words = Texts.joining([notice.encode() for _, notice in notices]).words()
        term_ids, self._vocabulary = words.numbered()
        self._templates = [
            _Template(ids, _parse_key_phrases(notice))
            for ids, (_, notice) in zip(
                np.split(term_ids, words.offsets[1:-1]), notices
            )
        ]
        doc_freqs = Counter(
            word for template in self._templates for word in set(template.words)
        )
        self._idf = np.log1p(
            [len(notices) / doc_freqs[word] for word in range(len(doc_freqs))]
        )
        # Position gap between consecutive texts, so that a match cannot span two of them.
        self._gap = words.counts.max(initial=0) + slop
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            for phrase in template.phrases:
                position = phrase[np.argmax(self._idf[template.words[phrase]])]
                self._postings[template.words[position]].append((template_id, position))

    def scan(self, texts: Texts) -> Columns:
        words = texts.words()
        term_ids = (
            pc.index_in(words.values.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_starts = words.offsets + self._gap * np.arange(len(words.offsets))
        positions = in_vocab + self._gap * (
            np.searchsorted(words.offsets, in_vocab, "right") - 1
        )
        text_postings = Postings(term_ids[in_vocab], positions, len(self._vocabulary))

        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for template_id, candidates in self._proposed_starts(text_postings).items():
            starts, scores = self._verify(
                self._templates[template_id], candidates, text_postings
            )
            matches.append((starts, np.full(len(starts), template_id), scores))
        columns = [np.concatenate(column) for column in zip(*matches)]
        starts, template_ids, scores = (
            column[np.lexsort(columns[1::-1])] for column in columns
        )
        offsets = np.searchsorted(starts, text_starts)
        word_indices = starts - np.repeat(text_starts[:-1], np.diff(offsets))
        fields = {
            "label": self._labels.take(template_ids),
            "word": word_indices,
            "score": scores,
        }
        match_lists = build_list_array(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return {"n_words": words.counts, "matches": match_lists}

    def _proposed_starts(self, text_postings: Postings) -> dict[int, list[np.ndarray]]:
        """Return candidate start positions per anchor, for templates whose anchors all occur."""
        candidates: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for word in self._postings.keys() & set(np.flatnonzero(text_postings.counts)):
            for template_id, position in self._postings[word]:
                candidates[template_id][position] = (
                    text_postings.positions(word) - position
                )
        return {
            template_id: [starts[position] for position in sorted(starts)]
            for template_id, starts in candidates.items()
            if len(starts) == len(self._templates[template_id].phrases)
        }

    def _verify(
        self, template: _Template, candidates: list[np.ndarray], text_postings: Postings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates and return each match's first key phrase position and score."""

        def match_phrase(phrase: range, starts: np.ndarray) -> np.ndarray:
            for i in phrase:
                starts = starts[
                    text_postings.between(template.words[i], starts + i, starts + i)
                ]
            return starts

        starts, *other_starts = map(match_phrase, template.phrases, candidates)
        for phrase_starts in other_starts:
            left = np.searchsorted(phrase_starts, starts - self._slack)
            starts = starts[
                left < np.searchsorted(phrase_starts, starts + self._slack, "right")
            ]
        earliest = starts - self._slack
        latest = starts + self._slack
        missing_weight = sum(
            self._idf[word] * ~text_postings.between(word, earliest + i, latest + i)
            for i, word in enumerate(template.words)
        )
        scores = 1 - missing_weight / self._idf[template.words].sum()
        is_match = scores >= self._min_score
        return starts[is_match] + template.phrases[0].start, scores[is_match]


def _parse_key_phrases(notice: str) -> list[range]:
    parts = Texts.joining(re.split(rb"[{}]", notice.encode()))
    offsets = parts.words().offsets.tolist()
    phrases = [range(start, stop) for start, stop in zip(offsets[1::2], offsets[2::2])]
    if not phrases or not all(phrases):
        raise ValueError(f"a notice needs key phrases of at least one word: {notice!r}")
    return phrases
