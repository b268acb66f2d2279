from dataclasses import replace

import pytest

from tests.building import make_synthetic_token_lists
from tests.comparing import assert_same_rows, collect_rows
from topicloom.lda.grouped import load_group_model, save_group_models, train_per_group
from topicloom.lda.likelihood import log_likelihood
from topicloom.lda.restarts import group_likelihoods, train_best_per_group
from topicloom.lda.settings import LdaSettings
from topicloom.runtime.batches import create_local_dataframe

SETTINGS = LdaSettings(k=3, iterations=2)
BLOCKS_BY_GROUP = {"hot": "abc", None: "bcd", "1:": "cde", "": "xyz"}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (group, tokens)
        for group in BLOCKS_BY_GROUP
        for tokens in make_synthetic_token_lists(9, BLOCKS_BY_GROUP[group])
    ]
    rows += [("hot", None), (None, [None]), ("wordless", [])]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_dataframe(
        spark, rows_with_ids, "doc_id bigint, source string, tokens array<string>"
    )


def test_group_likelihood_matches_standalone_model(spark, documents, tmp_path):
    fitted = train_per_group(documents, "source", SETTINGS)
    terms = save_group_models(fitted, "source", SETTINGS, str(tmp_path))
    scores = dict(group_likelihoods(documents, terms, "source", SETTINGS).collect())
    model = load_group_model(spark, str(tmp_path), None)
    expected = (
        log_likelihood(documents.filter("source IS NULL"), model).first().log_likelihood
    )
    assert scores.keys() == BLOCKS_BY_GROUP.keys() and scores[None] == pytest.approx(
        expected
    )


def test_selects_highest_likelihood_restart_per_group(documents):
    fits = [
        train_per_group(documents, "source", replace(SETTINGS, seed=seed))
        for seed in (0, 1)
    ]
    first_scores, second_scores = (
        dict(group_likelihoods(documents, fit, "source", SETTINGS).collect())
        for fit in fits
    )
    best_seeds = {
        source: int(second_scores[source] > first_scores[source])
        for source in BLOCKS_BY_GROUP
    }
    expected = [
        row
        for seed, fit in enumerate(fits)
        for row in collect_rows(fit)
        if best_seeds[row["source"]] == seed
    ]
    assert set(best_seeds.values()) == {0, 1}
    assert_same_rows(
        collect_rows(train_best_per_group(documents, "source", SETTINGS, 2)), expected
    )


def test_empty_documents_yield_no_models_and_zero_starts_raises(documents):
    empty_docs_df = documents.filter("source = 'wordless'")
    assert train_best_per_group(empty_docs_df, "source", SETTINGS, 2).collect() == []
    with pytest.raises(ValueError, match="starts"):
        train_best_per_group(documents, "source", SETTINGS, 0)
