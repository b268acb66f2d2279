"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean of its words' character n-gram embeddings, which a linear
softmax layer maps to a probability. Both are trained jointly. This generalizes to misspelled
insults unseen in training, since they share most of their n-grams with the known spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicloom.llm.columns import unique_column_name, with_text_columns
from topicloom.llm.learning import SampleLimits, descend, sample_labelled_texts
from topicloom.llm.ragged import distinct, list_sums, parent_indices, concat_ranges
from topicloom.llm.texts import Texts
from topicloom.runtime.batches import bounded_batches, lengths_to_offsets

TOXICITY_THRESHOLD = 0.7

_NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pad each bag with about a sentence's worth of zero vectors, so that a short text is not flagged
# just because it happens to share one n-gram with an insult.
_SMOOTHING_NGRAMS = 500
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_LEARNING_RATE = 0.3
_TRAINING_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: ``embeddings`` for n-gram hash ``buckets``, softmax ``weights`` and ``bias``.

    All other buckets have a zero embedding. There are at most 2**21 buckets for any corpus size.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return the (non-toxic, toxic) class probabilities for each text's mean embedding."""
        logits = mean_embeddings @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(negatives=4_000, positives=2_000),
    dimensions: int = 8,
    steps: int = 80,
) -> ToxicityModel:
    """Train on a bounded ``sample`` of the documents in ``labels(doc_id, label)`` (1 = toxic).

    Classes are weighted equally regardless of imbalance. With no examples, every text scores 0.5;
    with examples of only one class, every text is assigned that class. See
    :func:`sample_labelled_texts` for the handling of nulls and duplicate ids.
    """
    texts, targets = sample_labelled_texts(documents, labels, sample)
    examples = pa.record_batch({"text": texts, "toxic": targets})
    batches = list(bounded_batches([examples], "text", _TRAINING_BATCH_BYTES))
    buckets, lr_scale = _select_discriminative_buckets(batches)
    bucket_index = _build_bucket_index(buckets)
    bags = [
        _NgramBags.of(Texts.of(batch["text"])).restricted_to(bucket_index)
        for batch in batches
    ]
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), dimensions)),
        np.random.default_rng(0).normal(size=(dimensions, 2)),
        np.zeros(2),
    )
    sample_weights = 1 / np.bincount(targets)[targets, None]
    split_indices = lengths_to_offsets([len(batch) for batch in batches])[1:-1]

    def compute_gradients() -> list[np.ndarray]:
        means = np.concatenate([bag.means(model.embeddings) for bag in bags])
        errors = (model.probabilities(means) - np.eye(2)[targets]) * sample_weights
        errors_by_bag = zip(bags, np.split(errors, split_indices))
        bucket_errors = sum(
            bag.pulls(bag_errors, len(buckets)) for bag, bag_errors in errors_by_bag
        )
        return [bucket_errors @ model.weights.T, means.T @ errors, errors.sum(axis=0)]

    if bags:
        parameters = [model.embeddings, model.weights, model.bias]
        descend(
            parameters,
            compute_gradients,
            steps,
            [_LEARNING_RATE * lr_scale[:, None], _LEARNING_RATE, _LEARNING_RATE],
        )
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that the full ``text`` is toxic.

    Rows are scored independently, so ids, duplicates and other columns have no effect. A text that
    is null or has no words maps to the zero vector and scores like one with no discriminative
    n-grams. Empty input produces empty output.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: Texts) -> dict[str, np.ndarray]:
        local_model = ToxicityModel(**broadcast_params.value)
        bags = _NgramBags.of(texts).restricted_to(
            _build_bucket_index(local_model.buckets)
        )
        return {
            name: local_model.probabilities(bags.means(local_model.embeddings))[:, 1]
        }

    return with_text_columns(
        documents, score_batch, f"`{name}` double", batch_bytes=2 << 20
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns unchanged."""
    name = unique_column_name(documents, "toxicity")
    return (
        score_toxicity(documents, model, name).filter(col(name) < threshold).drop(name)
    )


@dataclass(frozen=True)
class _NgramBags:
    """Sparse text-to-word and word-to-n-gram mappings for a batch of texts.

    ``sizes`` holds each text's n-gram count, including the smoothing term.
    """

    use_text: np.ndarray
    use_word: np.ndarray
    gram_word: np.ndarray
    gram_row: np.ndarray
    n_words: int
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _NgramBags:
        words = texts.words()
        word_ids, vocabulary = words.numbered()
        gram_word, buckets = _hash_ngrams(vocabulary.to_pylist())
        ngram_counts = np.bincount(gram_word, minlength=len(vocabulary))
        sizes = list_sums(ngram_counts[word_ids], words.offsets) + _SMOOTHING_NGRAMS
        return cls(
            parent_indices(words.counts),
            word_ids,
            gram_word,
            buckets,
            len(vocabulary),
            sizes,
        )

    def restricted_to(self, rows: np.ndarray) -> _NgramBags:
        """Map buckets to embedding ``rows``, dropping n-grams and words with no embedding."""
        gram_row = rows[self.gram_row]
        words, gram_word = np.unique(self.gram_word[gram_row >= 0], return_inverse=True)
        new_word_ids = np.full(self.n_words, -1, np.int32)
        new_word_ids[words] = np.arange(len(words))
        use_word = new_word_ids[self.use_word]
        return replace(
            self,
            use_text=self.use_text[use_word >= 0],
            use_word=use_word[use_word >= 0].astype(np.intp),
            gram_word=gram_word,
            gram_row=gram_row[gram_row >= 0].astype(np.intp),
            n_words=len(words),
        )

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean n-gram embedding of each text."""
        word_vectors = _scatter_add(
            embeddings, self.gram_row, self.gram_word, self.n_words
        )
        return (
            _scatter_add(word_vectors, self.use_word, self.use_text, len(self.sizes))
            / self.sizes[:, None]
        )

    def pulls(self, errors: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate per-text errors to the embedding rows (the transpose of :meth:`means`)."""
        word_errors = _scatter_add(
            errors / self.sizes[:, None], self.use_text, self.use_word, self.n_words
        )
        return _scatter_add(word_errors, self.gram_word, self.gram_row, n_rows)

    def text_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs as two parallel arrays."""
        text, word = np.divmod(
            distinct(self.use_text * self.n_words + self.use_word), self.n_words
        )
        ngram_counts = np.bincount(self.gram_word, minlength=self.n_words)
        by_word = self.gram_row[np.argsort(self.gram_word, kind="stable")]
        buckets = by_word[
            concat_ranges(lengths_to_offsets(ngram_counts)[word], ngram_counts[word])
        ]
        pairs = distinct(np.repeat(text << _BUCKET_BITS, ngram_counts[word]) | buckets)
        return pairs >> _BUCKET_BITS, pairs & ((1 << _BUCKET_BITS) - 1)


def _hash_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bucket of every character n-gram in each lowercased ``<word>``."""
    delimited = b"<%b>" % b"><".join(words) if words else b""
    codepoints = np.frombuffer(
        delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    word_ids = np.cumsum(codepoints == ord("<"), dtype=np.int32) - 1
    hashes = codepoints * _HASH_MULTIPLIER
    gram_words = []
    buckets = []
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = (
            (hashes ^ hashes >> 29)[:-1] + codepoints[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            gram_words.append(word_ids[length - 1 :][within_word])
            buckets.append((hashes >> 64 - _BUCKET_BITS).astype(np.int32)[within_word])
    return np.concatenate(gram_words), np.concatenate(buckets)


def _select_discriminative_buckets(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in one class, and their learning-rate scales.

    Insults are a small part of a toxic text. If every rare n-gram had a trainable embedding, the
    model would overfit to those n-grams and miss the insults.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        text, bucket = _NgramBags.of(Texts.of(batch["text"])).text_buckets()
        label = batch["toxic"].to_numpy()[text]
        np.add.at(counts.reshape(-1), label << _BUCKET_BITS | bucket, np.int32(1))
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    observed = counts[:, seen_buckets].astype(np.float64)
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    expected = class_priors * observed.sum(axis=0)
    g_statistic = 2 * (observed * np.log(observed.clip(1) / expected)).sum(axis=0)
    log_freq_nontoxic, log_freq_toxic = np.log(observed / class_priors + 1)
    lr_scale = np.clip(np.abs(log_freq_toxic - log_freq_nontoxic) - 1, 0, 1)
    is_discriminative = (g_statistic > _CHI_SQUARED_THRESHOLD) & (lr_scale > 0)
    return seen_buckets[is_discriminative], lr_scale[is_discriminative]


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Accumulate ``matrix[sources[i]]`` into row ``targets[i]`` of a new ``size``-row matrix."""
    return np.array(
        [np.bincount(targets, column[sources], size) for column in matrix.T]
    ).T
