"""Binary vector codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Each code is split into substrings that each key one hash table (multi-index hashing; Norouzi et
al., 2012). If more tables are needed, the bits are permuted and split again. Every table stores a
copy of the code, so lengthening it instead would make the index size quadratic in the table count.

A table's key only needs to be long enough for each bucket to fit in a task. The task probes the
bucket with several longer keys, which add other bits of the code and are never stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from topicloom.llm.ragged import concat_ranges, slice_by_budget

# Number of 64-bit words per code. Each word comes from a separate rotation.
CODE_WORDS = 3

_BITS_PER_ROTATION = 64
_ITERATIONS = 20
# Centring balances the bits, but widens the angles between vectors that lie close to the centre.
_MAX_CENTRE_NORM = 0.5
_N_PROBE_PAIRS = 4096
_MAX_KEYS = 512
# Target recall of a table's probe keys for similar pairs in the same bucket.
_RECALL_WITHIN_CELL = 0.95
_PAIRS_AT_A_TIME = 1 << 17
# Odd multipliers that mix the words of a key into a single hash.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes. Each row of ``masks`` selects one table's key bits.

    ``probe_masks[table]`` selects the longer keys used to search that table's buckets.
    Codes whose Hamming distance exceeds ``radius`` are treated as dissimilar.
    """

    centre: np.ndarray
    projection: np.ndarray
    masks: np.ndarray
    probe_masks: np.ndarray
    radius: int

    @property
    def n_tables(self) -> int:
        return len(self.masks)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _words((unit_vectors - self.centre) @ self.projection > 0)

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield index pairs of codes within the radius whose first key collision is in ``table``.

        Pairs are yielded in batches of bounded size, regardless of how many codes share a key.
        """
        n_probes = self.probe_masks.shape[1]
        all_masks = self.probe_masks.reshape(-1, CODE_WORDS)
        left_words = np.ascontiguousarray(left.T)
        right_words = np.ascontiguousarray(right.T)
        for mask_idx, mask in enumerate(self.probe_masks[table], table * n_probes):
            for left_idx, right_idx in _sort_merge_join(
                _hash_keys(left_words, mask), _hash_keys(right_words, mask)
            ):
                bit_diffs = left_words.take(left_idx, axis=1) ^ right_words.take(
                    right_idx, axis=1
                )
                distances = np.bitwise_count(bit_diffs).sum(axis=0, dtype=np.uint8)
                matches = np.flatnonzero(distances <= self.radius)
                matches = matches[~_masked_bits_differ(bit_diffs[:, matches], mask)]
                for previous_mask in all_masks[:mask_idx]:
                    if not matches.size:
                        break
                    matches = matches[
                        _masked_bits_differ(bit_diffs[:, matches], previous_mask)
                    ]
                yield np.stack([left_idx[matches], right_idx[matches]])


def learn_quantiser(
    sample: np.ndarray,
    key_bits: int,
    threshold: float,
    recall: float,
    probed_bits: int = 0,
) -> Quantiser:
    """Learn rotations from a sample of unit vectors and select tables with ``key_bits``-bit keys.

    Tables are added until a fraction ``recall`` of probe pairs, whose cosine similarity is exactly
    ``threshold``, collide in at least one table. More similar pairs have higher recall. If too many
    tables would be needed, the keys are shortened to preserve recall. ``probed_bits`` of each key
    are reserved for the search within a bucket, which gives larger buckets and far fewer tables.

    Half of the sample is held out for the probe pairs: a rotation moves its training vectors away
    from the quantisation boundaries, so reusing them would overestimate recall.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(_MAX_CENTRE_NORM, np.linalg.norm(mean))
    train_sample = sample[: (len(sample) + 1) // 2]
    holdout_sample = sample[len(sample) // 2 :]
    axes = _principal_axes(train_sample - centre)
    reduced = (train_sample - centre) @ axes
    pairs = _sample_probe_pairs(holdout_sample, threshold, rng)
    rotations = [learn_rotation(reduced, _ITERATIONS, rng) for _ in range(CODE_WORDS)]
    projection = axes @ np.hstack(rotations)
    probe_codes, neighbour_codes = (
        _words((side - centre) @ projection > 0) for side in pairs
    )
    bit_diffs = (probe_codes ^ neighbour_codes).T
    masks = _select_masks_for_recall(
        bit_diffs, key_bits - probed_bits, probed_bits, recall, rng
    )
    radius = int(np.bitwise_count(bit_diffs).sum(axis=0).max())
    return Quantiser(centre, projection, *masks, radius)


def learn_rotation(
    points: np.ndarray, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes steps."""
    rotation = _nearest_rotation(rng.normal(size=(points.shape[1], _BITS_PER_ROTATION)))
    for _ in range(iterations):
        rotation = _nearest_rotation(
            points.T @ np.where(points @ rotation > 0, 1.0, -1.0)
        )
    return rotation


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors of any magnitude to unit length in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def _hash_keys(words: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Hash each code's masked bits. ``words`` has one row per word and one column per code."""
    keys = words & mask[:, None]
    return ((keys ^ (keys >> np.uint64(32))) * _HASH_MULTIPLIERS[:, None]).sum(axis=0)


def _masked_bits_differ(bit_diffs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return (bit_diffs & mask[:, None]).any(axis=0)


def _sort_merge_join(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort-merge join two key arrays, yielding batches of matching left and right indices."""
    left_order = np.argsort(left)
    right_order = np.argsort(right)
    left, right = left[left_order], right[right_order]
    starts = np.searchsorted(right, left)
    counts = np.searchsorted(right, left, "right") - starts
    for batch in slice_by_budget(counts, _PAIRS_AT_A_TIME):
        right_idx = right_order[concat_ranges(starts[batch], counts[batch])]
        yield np.repeat(left_order[batch], counts[batch]), right_idx


def _select_masks_for_recall(
    bit_diffs: np.ndarray,
    table_bits: int,
    probed_bits: int,
    recall: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Select table and probe masks that reach ``recall`` on the XORed pairs in ``bit_diffs``."""
    n_probes = _probes_per_table(bit_diffs, probed_bits)
    unmatched, masks, probe_masks = bit_diffs, [], []
    for mask in islice(_iter_substring_masks(table_bits, rng), _MAX_KEYS // n_probes):
        masks.append(mask)
        probe_masks.append(
            list(islice(_iter_extended_masks(mask, probed_bits, rng), n_probes))
        )
        for probe_mask in probe_masks[-1]:
            unmatched = unmatched[:, _masked_bits_differ(unmatched, probe_mask)]
        if unmatched.size <= (1 - recall) * bit_diffs.size:
            return np.array(masks), np.array(probe_masks)
    reduced_bits = (table_bits, probed_bits - 1) if probed_bits else (table_bits - 1, 0)
    return _select_masks_for_recall(bit_diffs, *reduced_bits, recall, rng)


def _probes_per_table(bit_diffs: np.ndarray, probed_bits: int) -> int:
    collision_prob = (
        1 - np.bitwise_count(bit_diffs).mean() / _BITS_PER_ROTATION
    ) ** probed_bits
    if collision_prob >= _RECALL_WITHIN_CELL:
        return 1
    return math.ceil(math.log1p(-_RECALL_WITHIN_CELL) / math.log1p(-collision_prob))


def _iter_extended_masks(
    mask: np.ndarray, n_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Endlessly yield ``mask`` plus ``n_bits`` random bits, drawn without replacement per round."""
    is_set = np.unpackbits(mask.view(np.uint8), bitorder="little").astype(bool)
    bits = np.arange(len(is_set))
    while True:
        unset_bits = rng.permutation(bits[~is_set])
        for start in range(0, len(unset_bits) - n_bits + 1, max(n_bits, 1)):
            yield mask | _words(np.isin(bits, unset_bits[start : start + n_bits]))


def _iter_substring_masks(
    n_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Endlessly yield substring masks, first in the original bit order and then in random ones."""
    bits = np.arange(CODE_WORDS * _BITS_PER_ROTATION)
    order = bits.reshape(CODE_WORDS, -1)
    while True:
        for start in range(0, len(bits) - n_bits + 1, max(n_bits, 1)):
            yield _words(np.isin(bits, order.ravel()[start : start + n_bits]))
        order = rng.permuted(rng.permutation(order, axis=1), axis=0)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _principal_axes(points: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(points.T @ points).eigenvectors[:, -_BITS_PER_ROTATION:]


def _sample_probe_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to the given cosine, roughly towards another one."""
    probes, targets = sample[rng.integers(len(sample), size=(2, _N_PROBE_PAIRS))]
    if sample.shape[1] == 1:
        return probes, probes
    directions = targets + l2_normalise_rows(rng.normal(size=probes.shape)) / 4
    directions -= probes * (probes * directions).sum(axis=1, keepdims=True)
    return probes, cosine * probes + np.sqrt(1 - cosine**2) * l2_normalise_rows(
        directions
    )
