import numpy as np
import pytest

from topicloom.lda.bags import Bags
from topicloom.lda.em import EmUpdateRule
from topicloom.lda.settings import LdaSettings
from topicloom.lda.sorted_bags import reindex_slots_by_frequency, update_sorted
from topicloom.lda.sums import TermSums
from topicloom.runtime.batches import lengths_to_offsets

RULE = EmUpdateRule(
    [LdaSettings(2), LdaSettings(1), LdaSettings(4, alpha=1.5, beta=1.01)]
)


def make_em_state(lengths, n_terms, count=1.0, total=100.0):
    rng = np.random.default_rng(0)
    term_ids = np.concatenate(
        [rng.choice(n_terms, length, replace=False) for length in lengths]
    )
    terms, slots = reindex_slots_by_frequency(*np.unique(term_ids, return_inverse=True))
    assert (terms[slots] == term_ids).all() and (np.diff(np.bincount(slots)) >= 0).all()
    counts = count * rng.random(len(term_ids))
    weights = rng.random((len(terms), 7)) + 1
    topic_counts = rng.random((len(lengths), 7))
    return (
        Bags(lengths_to_offsets(lengths), slots, counts, weights),
        topic_counts,
        total + topic_counts,
    )


def reference_em_update(bags, topic_counts, totals):
    sums = TermSums(bags.head)
    return *RULE.update(bags, topic_counts, totals, sums), sums.finish()


@pytest.mark.parametrize(
    ("lengths", "n_terms"),
    [
        ([0, 1, 1, 3, 3, 9], 12),
        ([5, 0, 2, 5], 6),
        ([40] * 500, 900),
        ([60_000] * 2, 90_000),
    ],
    ids=["sorted", "unsorted", "a long run", "wide slots"],
)
def test_sorted_update_matches_reference_for_all_fits_without_scatter_add(
    monkeypatch, lengths, n_terms
):
    state = make_em_state(lengths, n_terms)
    expected_outputs = reference_em_update(*state)
    monkeypatch.delattr(TermSums, "add")
    for actual, expected in zip(
        update_sorted(RULE, *state), expected_outputs, strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-11)


def test_large_counts_with_tiny_probabilities_do_not_overflow():
    state = make_em_state([2, 3, 3], 5, count=1e200, total=1e200)
    for actual, expected in zip(
        update_sorted(RULE, *state), reference_em_update(*state), strict=True
    ):
        assert np.isfinite(actual).all()
        np.testing.assert_allclose(actual, expected)
