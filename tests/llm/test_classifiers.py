import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
    split_words,
)
from topicloom.llm import quality, queries, toxicity
from topicloom.llm.chain_field import LinearChainCrf
from topicloom.llm.learning import SampleLimits, sample_labelled_texts
from topicloom.llm.texts import Texts

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic test data: insults to inject, mapped to misspellings absent from the training set.
INSULTS = {"pathetic": "patheticc", "worthless": "wurthless", "disgusting": "DISGUSTIN"}


def get_held_out_predictions(scored_rows, data_dir, label_col, threshold):
    """Validate every scored row, then return the held-out true and predicted labels."""
    assert sorted(row.doc_id for row in scored_rows) == sorted(
        n for (n,) in read_parquet_rows(data_dir, "documents", "doc_id")
    )
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", label_col))
    return np.array(
        [
            (labels[n], predicted)
            for n, held_out, _, predicted in scored_rows
            if held_out and n in labels
        ]
    ).T


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(0)
    insults = [rng.choices([*INSULTS], k=3 * (n % 5 == 0)) for n in range(400)]
    rows = [
        (n, " ".join([make_random_text(n, 100), *words]))
        for n, words in enumerate(insults)
    ]
    labels_df = table(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    return toxicity.train_toxicity(table(spark, rows), labels_df)


@pytest.fixture(scope="module")
def line_model(spark, corpus_dir):
    return queries.train_quality_model(spark, corpus_dir)


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 8, 8, 11, 13])
    features = rng.normal(size=(13, 4))
    crf = LinearChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(2, 2)))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_normaliser = 0
    for start, stop in pairwise(offsets):
        padded = np.pad(features[start:stop], [(1, 1), (0, 0)]) @ crf.weights
        logits = padded[:-2, 0] + padded[1:-1, 1] + padded[2:, 2]
        paths = np.array(list(product([0, 1], repeat=stop - start)), int)
        weights = np.exp(
            paths @ logits + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_normaliser += np.log(weights.sum())
        weights /= weights.sum()
        marginals.extend(weights @ paths)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    actual = crf.beliefs(features, offsets)
    assert actual == (
        approx(marginals),
        approx(transition_counts),
        approx(log_normaliser),
    )


def test_crf_learns_from_adjacent_position_features():
    features = np.random.default_rng(1).normal(size=(600, 1))
    labels = np.roll(features[:, 0] > 0, 1).astype(int)
    offsets = np.array([0, 600])
    marginals = (
        LinearChainCrf.fit(features, offsets, labels, 80)
        .beliefs(features, offsets)
        .marginals
    )
    assert np.mean((marginals > 0.5) == labels) > 0.97


def test_quality_model_is_accurate_on_held_out_documents(spark, corpus_dir):
    scored_rows = queries.quality_scores(spark, corpus_dir).collect()
    y_true, y_pred = get_held_out_predictions(scored_rows, corpus_dir, "quality", 0.5)
    assert y_pred[y_true == 1].mean() > 0.97 and y_pred[y_true == 0].mean() < 0.1


def test_quality_score_is_weighted_by_line_length(spark, corpus_dir, line_model):
    good_ids = {
        doc_id
        for doc_id, label in read_parquet_rows(
            corpus_dir, "labels", "doc_id", "quality"
        )
        if label
    }
    texts = [
        text
        for n, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
        if n in good_ids
    ]
    clean_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 200
    ][:4]
    # Deliberately corrupted for the test.
    lines = clean_lines + [line.replace(" ", "### ") for line in clean_lines[:3]]
    row = quality.score_quality(
        table(spark, [(1, "\n\n".join(lines))]), line_model
    ).first()
    assert row.good_lines == [True] * 4 + [False] * 3
    assert row.score == approx(
        np.average(row.line_scores, weights=[len(x.encode()) for x in lines])
    )


def test_quality_handles_edge_case_rows(spark, line_model):
    long_text = "\n".join(["BUY!! NOW!! BUY!! NOW!!"] * 50_000)
    docs_df = make_df_with_conflicting_columns(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text] * 2]
    )
    scored_rows = quality.score_quality(docs_df, line_model).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert all(
        0 <= row.score <= 1 and row.score == approx(scores[row.text], abs=1e-5)
        for row in scored_rows
    )
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0] and scores[
        long_text
    ] < 0.1
    assert max(len(row.line_scores) for row in scored_rows) == 50_000
    expected = [row for row in docs_df.collect() if scores[row.text] >= 0.5]
    assert_same_rows(quality.drop_low_quality(docs_df, line_model).collect(), expected)


def test_toxicity_model_is_accurate_on_held_out_documents(spark, corpus_dir):
    data_dir = corpus_dir.replace("sf0.01", "sf0.1")
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    y_true, y_pred = get_held_out_predictions(scored_rows, data_dir, "toxic", 0.7)
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.01


def test_toxicity_handles_unseen_misspellings_and_edge_case_rows(spark, insult_model):
    misspelt = [
        f"{make_random_text(n, 80)} {word} {word}, {word}!"
        for n, word in enumerate(INSULTS.values(), 500)
    ]
    toxic = [*misspelt, make_random_text(600, 150_000) + " worthless" * 5_000]
    non_toxic = [*EDGE_CASE_TEXTS, make_random_text(601, 100)]
    docs_df = make_df_with_conflicting_columns(
        spark, [(None, text) for text in (toxic + non_toxic) * 2]
    )
    expected = [row for row in docs_df.collect() if row.text in non_toxic]
    assert_same_rows(toxicity.drop_toxic(docs_df, insult_model).collect(), expected)


def reference_hash_buckets(text):
    """Yield the hash bucket of each character n-gram in the text."""
    multiplier = int(toxicity._HASH_MULTIPLIER)
    for word in split_words(text):
        padded_word = f"<{word.decode().lower()}>"
        for length, start in product(range(3, 7), range(len(padded_word))):
            if start + length <= len(padded_word):
                hash_value = 0
                for char in padded_word[start : start + length]:
                    hash_value = (
                        ((hash_value ^ hash_value >> 29) + ord(char))
                        * multiplier
                        % 2**64
                    )
                yield hash_value >> 43


def reference_probabilities(model, text):
    vectors = dict(zip(model.buckets, model.embeddings))
    buckets = list(reference_hash_buckets(text))
    total = sum(
        (vectors.get(bucket, 0) for bucket in buckets), np.zeros(len(model.weights))
    )
    logits = total / (len(buckets) + 500) @ model.weights + model.bias
    return np.exp(logits - np.logaddexp(*logits))


def test_toxicity_scores_match_reference(spark, insult_model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(n, 60)} {word}"
            for n, word in enumerate(INSULTS.values())
        ),
    ]
    scored_rows = toxicity.score_toxicity(
        table(spark, enumerate(texts)), insult_model
    ).collect()
    assert len({round(row.score, 9) for row in scored_rows}) > 3
    assert all(
        row.score == approx(reference_probabilities(insult_model, row.text)[1])
        for row in scored_rows
    )


def test_toxicity_gradients_match_finite_differences(spark, monkeypatch):
    captured_args = []
    monkeypatch.setattr(toxicity, "descend", lambda *args: captured_args.extend(args))
    rows = [
        (n, f"{make_random_text(n, 3, 9)} {'kind' if n % 3 else 'vile'}")
        for n in range(36)
    ]
    labels_df = table(spark, [(n, int(n % 3 == 0)) for n in range(36)], LABELS_SCHEMA)
    model = toxicity.train_toxicity(table(spark, rows), labels_df)
    rng = np.random.default_rng(0)
    params, compute_gradients = captured_args[:2]
    model.embeddings[:] = 10 * rng.normal(size=model.embeddings.shape)

    def compute_loss():
        losses = np.array(
            [-np.log(reference_probabilities(model, text)) for _, text in rows]
        )
        return losses[::3, 1].mean() + np.delete(losses[:, 0], slice(0, None, 3)).mean()

    for param, grad in zip(params, compute_gradients()):
        step = 1e-5 * rng.normal(size=param.shape)
        param += step
        loss_plus = compute_loss()
        param -= 2 * step
        assert param.size and (loss_plus - compute_loss()) / 2 == approx(
            (grad * step).sum(), rel=1e-5
        )
        param += step


def test_line_features_match_reference():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "Buy buy BUY now!!\n  a|b \nBuy buy BUY now!!\n---",
    ]
    expected = []
    for text in texts:
        lines = [line.strip() for line in text.encode().splitlines() if line.strip()]
        for line in lines:
            words = split_words(line.decode())
            num_words = max(len(words), 1)
            ratios = [
                sum(mask[byte] for byte in line) / len(line)
                for mask in quality._BYTE_CLASSES
            ]
            ratios.append((len(words) - len(set(words))) / num_words)
            ratios.append(sum(a == b for a, b in pairwise(words)) / num_words)
            ratios.append(sum(len(word) <= 3 for word in words) / num_words)
            confidence = num_words / (num_words + 8)
            extra_features = [
                confidence,
                np.log1p(sum(map(len, words)) / num_words),
                1 / lines.count(line),
            ]
            expected.append(
                [*np.sqrt(ratios), *np.multiply(ratios, confidence), *extra_features]
            )
    actual = quality._line_features(
        quality._split_nonblank_lines(Texts.joining([t.encode() for t in texts]))
    )
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, label):
    docs_df = table(spark, [(n, make_random_text(n, 30)) for n in range(20)])
    labels_df = table(spark, [(n, label) for n in range(15)], LABELS_SCHEMA)
    for train, score in (
        (toxicity.train_toxicity, toxicity.score_toxicity),
        (quality.train_quality, quality.score_quality),
    ):
        scored_rows = score(docs_df, train(docs_df, labels_df)).collect()
        assert {round(row.score) for row in scored_rows} == {label}


def test_empty_training_set_gives_neutral_score(spark):
    empty_docs_df = table(spark, [])
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    single_doc_df = table(spark, [(1, "Text.")])
    for train, score in (
        (toxicity.train_toxicity, toxicity.score_toxicity),
        (quality.train_quality, quality.score_quality),
    ):
        model = train(empty_docs_df, empty_labels_df)
        assert (
            score(single_doc_df, model).first().score == 0.5
            and score(empty_docs_df, model).collect() == []
        )


def test_sample_is_bounded_correctly_labelled_and_independent_of_partitioning(spark):
    rows = [(n, f"{n:03d}" * 3) for n in range(300)] + [
        (7, "zzz"),
        (None, "no id"),
        (300, "x" * 99),
    ]
    label_rows = [(n, n % 2) for n in range(301)] * 2 + [
        (None, 1),
        (5, None),
        (6, 3),
        (999, 1),
    ]
    docs_df = make_df_with_conflicting_columns(spark, rows)
    labels_df = table(spark, label_rows, LABELS_SCHEMA)
    texts, labels = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(200, 200, text_bytes=720)
    )
    assert np.bincount(labels).tolist() == [40, 40]
    assert [int(text[:3]) % 2 for text in texts.to_pylist()] == labels.tolist()
    resampled, _ = sample_labelled_texts(
        docs_df.repartition(5), labels_df, SampleLimits(40, 40, 5_000)
    )
    assert set(resampled.to_pylist()) <= set(texts.to_pylist()) and len(resampled) >= 79


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    label_rows = [
        (
            (n, 1 - good, 1 - toxic)
            if zlib.crc32(str(n).encode()) % 3 == 1
            else (n, good, toxic)
        )
        for n, good, toxic in read_parquet_rows(
            sample_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    flipped_df = table(spark, label_rows, "doc_id bigint, quality int, toxic int")
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    base_quality, flipped_quality = (
        queries.train_quality_model(spark, folder)
        for folder in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(base_quality.field.weights, flipped_quality.field.weights)
    base_toxicity, flipped_toxicity = (
        queries.train_toxicity_model(spark, folder)
        for folder in (sample_dir, str(tmp_path))
    )
    assert all(
        map(
            np.array_equal,
            vars(base_toxicity).values(),
            vars(flipped_toxicity).values(),
        )
    )
