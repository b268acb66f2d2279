"""Score document quality with a conditional random field (CRF) that labels lines good or bad."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicloom.llm.chain_field import LinearChainCrf
from topicloom.llm.columns import unique_column_name, with_text_columns
from topicloom.llm.learning import MIN_TEXTS, SampleLimits, sample_labelled_texts
from topicloom.llm.ragged import distinct, list_sums, parent_indices
from topicloom.llm.texts import TextPieces, Texts, byte_class
from topicloom.runtime.batches import Columns, build_list_array, lengths_to_offsets

QUALITY_THRESHOLD = 0.5

# The fraction of a line's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = [
    byte_class(rb"[A-Z]"),
    byte_class(rb"[.?]"),
    byte_class(rb"[0-9]"),
    byte_class(rb"[,;:'\"()-]"),
    byte_class(rb"!"),
    byte_class(rb"[#$%&*+=@^_`~]"),
    byte_class(rb"[|/\\<>\[\]{}]"),
    byte_class(rb"[\x00-\x20\x7f]"),
]
_SHORT_WORD_BYTES = 3
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, standardised with mean ``centre`` and scale ``spread``."""

    centre: np.ndarray
    spread: np.ndarray
    field: LinearChainCrf

    def judge(self, texts: Texts) -> Columns:
        lines = _split_nonblank_lines(texts)
        features = _standardise_features(
            _line_features(lines), self.centre, self.spread
        )
        line_scores = self.field.beliefs(features, lines.offsets).marginals
        lengths = np.diff(lines.values.offsets)
        score = list_sums(line_scores * lengths, lines.offsets) / list_sums(
            lengths, lines.offsets
        ).clip(1)
        return {
            "score": score.clip(0, 1),
            "line_scores": build_list_array(lines.offsets, line_scores),
            "good_lines": build_list_array(lines.offsets, line_scores >= 0.5),
        }


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(negatives=1_200, positives=4_800),
    sample_lines: int = 100_000,
    steps: int = 60,
) -> QualityModel:
    """Fit on a bounded ``sample`` of the documents labelled in ``labels(doc_id, label)`` (1 = good).

    The sample is capped at ``sample_lines`` lines and excludes texts longer than 1/64 of that cap.
    Lines inherit their document's label. Three of every four documents are concatenated into one
    sequence so that the CRF also sees label transitions. With no examples, every line scores 0.5;
    with examples from only one class, similar lines are assigned that class. See
    :func:`sample_labelled_texts` for how nulls and duplicate ids are handled.
    """
    texts, doc_labels = sample_labelled_texts(documents, labels, sample)
    n_lines = np.array([len(text.splitlines()) for text in Texts.of(texts)], np.int64)
    within_limit = n_lines <= sample_lines // MIN_TEXTS
    within_limit &= np.cumsum(n_lines * within_limit) <= sample_lines
    texts, doc_labels = texts.filter(within_limit), doc_labels[within_limit]
    batches = [
        _split_nonblank_lines(Texts.of(texts[i : i + 256]))
        for i in range(0, len(texts) + 1, 256)
    ]
    features = np.concatenate([_line_features(lines) for lines in batches])
    line_counts = np.concatenate([lines.counts for lines in batches])
    scaling_data = features if len(features) else np.zeros((1, features.shape[1]))
    mean = scaling_data.mean(axis=0)
    scale = scaling_data.std(axis=0).clip(_MIN_FEATURE_SCALE)
    doc_offsets = lengths_to_offsets(line_counts)
    sequence_offsets = np.append(
        doc_offsets[np.arange(len(doc_offsets)) % 4 < 2], doc_offsets[-1]
    )
    line_labels = np.repeat(doc_labels, line_counts)
    crf = LinearChainCrf.fit(
        _standardise_features(features, mean, scale),
        sequence_offsets,
        line_labels,
        steps,
    )
    return QualityModel(mean, scale, crf)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores``, ``good_lines`` and ``score``, replacing any columns with those names.

    The arrays hold the probability that each line of the full ``text`` is good and its predicted
    label; whitespace-only lines are skipped. ``score`` is the mean probability, weighted by line
    length. Null, empty or blank text has no lines and scores 0. Rows are scored independently, so
    ids, duplicates and other columns have no effect. Empty input yields empty output.
    """
    added_ddl = "score double, line_scores array<double>, good_lines array<boolean>"
    return with_text_columns(documents, model.judge, added_ddl, batch_bytes=1 << 20)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    score_col = unique_column_name(documents, "quality")

    def score_batch(texts: Texts) -> Columns:
        return {score_col: model.judge(texts)["score"]}

    scored = with_text_columns(
        documents, score_batch, f"{score_col} double", batch_bytes=1 << 20
    )
    return scored.filter(col(score_col) >= threshold).drop(score_col)


def _split_nonblank_lines(texts: Texts) -> TextPieces:
    """Split texts into lines, stripping whitespace and dropping blank lines."""
    lines_by_text = [
        list(filter(None, map(bytes.strip, text.splitlines()))) for text in texts
    ]
    lines = Texts.joining([line for lines in lines_by_text for line in lines])
    return TextPieces(
        lines, lengths_to_offsets([len(lines) for lines in lines_by_text])
    )


def _line_features(lines: TextPieces) -> np.ndarray:
    """Return a matrix of vocabulary-independent features with one row per line."""
    text, offsets = lines.values, lines.values.offsets
    line_lengths = np.diff(offsets)
    words = text.words()
    term_ids, _ = words.numbered()
    n_words = words.counts.clip(1)
    word_lengths = np.diff(words.values.offsets)
    line_term_keys = parent_indices(words.counts) << 32 | term_ids
    doc_line_keys = parent_indices(lines.counts) << 32 | lines.numbered()[0]
    _, inverse, line_frequencies = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )
    ratios = [
        *(
            list_sums(text.mask(byte_cls), offsets, np.int32) / line_lengths
            for byte_cls in _BYTE_CLASSES
        ),
        (
            words.counts
            - np.bincount(distinct(line_term_keys) >> 32, minlength=len(text))
        )
        / n_words,
        list_sums(np.diff(line_term_keys, prepend=-1) == 0, words.offsets) / n_words,
        list_sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets) / n_words,
    ]
    # Ratios are more reliable for long lines than for short ones.
    confidence = n_words / (n_words + 8)
    features = [
        *map(np.sqrt, ratios),
        *(ratio * confidence for ratio in ratios),
        confidence,
        np.log1p(list_sums(word_lengths, words.offsets) / n_words),
        1 / line_frequencies[inverse],
    ]
    return np.column_stack(features)


def _standardise_features(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features and append a constant bias column."""
    return np.column_stack([(features - mean) / scale, np.ones(len(features))])
