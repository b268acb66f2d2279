import math
from datetime import date, datetime
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.building import (
    collect_column,
    make_documents_df,
    make_lexicon,
    make_texts_df,
)
from tests.comparing import read_table_rows
from topicloom.operators.cutting import (
    UnknownWordModel,
    cut_with_new_words,
    index_words,
)
from topicloom.operators.learned_segmentation import (
    LearnedSegmenter,
    evaluate_segmentation,
    concat_tokens,
)
from topicloom.operators.segmentation import segment_by_context
from topicloom.operators.word_sets import MAIN, MEASURE, USER
from topicloom.plans.model_selection import split_by_date
from topicloom.plans.segmenter_training import train_segmenter
from topicloom.queries import text
from topicloom.queries.training import HELD_OUT_FROM
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.versions import read_current_table
from topicloom.sources.tables import Tables

DATED_TOKENS_SCHEMA = "doc_id bigint, published_at timestamp_ntz, tokens array<string>"
# Synthetic sentences. Each name occurs in only one document and starts with one of two surnames.
NAMES = [
    surname + given_name
    for surname in "王李"
    for given_name in ("小明", "大山", "春花", "秋月", "明山")
]
SENTENCES = [
    ["记者", name, "说", "，", "数据", "很", "好", None, "3"] for name in NAMES
]


def get_han_spans(tokens):
    tokens = list(filter(None, tokens or []))
    lengths = [len(regex.findall(r"\p{Script=Han}", token)) for token in tokens]
    spans = zip(pairwise(accumulate(lengths, initial=0)), tokens, lengths)
    return {(span, token) for span, token, length in spans if 0 < length == len(token)}


@given(st.text("甲乙丙𠀀", max_size=9), st.integers(0, 99))
@settings(deadline=None)
def test_segmentation_has_minimum_cost(han_text, seed):
    rng = np.random.default_rng(seed)
    known_chars = sorted("甲乙丙")
    word_costs = dict(zip(["甲", "甲乙", "乙丙𠀀", "丙丙丙丙"], 3 * rng.random(4)))
    oov_model = UnknownWordModel(
        np.array(list(map(ord, known_chars))), rng.random((4, 4)), rng.random(3)
    )

    def word_cost(word):
        rows = [known_chars.index(char) if char in known_chars else 3 for char in word]
        tags = [0] if len(word) == 1 else [1, *[2] * (len(word) - 2), 3]
        length_cost = (
            oov_model.length_costs[len(word) - 1] if len(word) <= 3 else math.inf
        )
        return min(
            word_costs.get(word, math.inf),
            length_cost + oov_model.tag_costs[rows, tags].sum(),
        )

    @cache
    def min_cost(suffix):
        return min(
            (
                word_cost(suffix[:n]) + min_cost(suffix[n:])
                for n in range(1, len(suffix) + 1)
            ),
            default=0,
        )

    dictionary = index_words(list(word_costs), list(word_costs.values()))
    (tokens,) = cut_with_new_words(
        pa.array([han_text]), dictionary, oov_model
    ).to_pylist()
    assert "".join(tokens) == han_text and sum(map(word_cost, tokens)) == pytest.approx(
        min_cost(han_text)
    )


@pytest.mark.parametrize("joined", [False, True])
def test_unknown_word_model_detects_unseen_names(spark, request, joined):
    if joined:
        request.getfixturevalue("tiny_broadcasts")
    dictionary = make_lexicon(spark, main=["分析", "Ｘ光"]).words(MAIN)
    segmenter = LearnedSegmenter.learn(
        make_documents_df(spark, [*SENTENCES, None, []]), dictionary
    )
    texts = ["记者王秋𠀀说数据分析很好", "李大花王春明，ＳＱＬ3", None, "", "。"]
    assert collect_column(segmenter.segment(make_texts_df(spark, texts))) == [
        ["记者", "王秋𠀀", "说", "数据", "分析", "很", "好"],
        ["李大花", "王春明", "sql3"],
        *[[]] * 3,
    ]


def test_held_out_boundaries_are_evaluated_but_excluded_from_training(spark, tmp_path):
    train_rows = [(i, None, tokens) for i, tokens in enumerate(SENTENCES)]
    held_out = (99, datetime(2025, 10, 1), ["记者", "王春山", "", "说数", "据", "A"])
    documents = create_local_dataframe(
        spark, [*train_rows, held_out], DATED_TOKENS_SCHEMA
    )
    lexicon = make_lexicon(spark)
    segmenter, accuracy = train_segmenter(
        documents, lexicon, HELD_OUT_FROM, str(tmp_path)
    )
    assert accuracy == (0.5, 0.5, 0.5, 0.5, 4, 2)
    assert read_current_table(spark, f"{tmp_path}/accuracy").collect() == [accuracy]
    assert {row.word for row in segmenter.words.filter("was_new").collect()} == set(
        NAMES
    )


def test_segments_text_with_empty_training_data_and_lexicon(spark, tmp_path):
    empty_df = create_local_dataframe(spark, [], DATED_TOKENS_SCHEMA)
    segmenter, accuracy = train_segmenter(
        empty_df, make_lexicon(spark), date.max, str(tmp_path)
    )
    assert accuracy == (None, None, None, None, 0, 0)
    assert (
        "".join(*collect_column(segmenter.segment(make_texts_df(spark, ["数据" * 9]))))
        == "数据" * 9
    )


def test_learned_segmenter_outperforms_context_baseline_on_held_out_data(
    spark, corpus_dir, tmp_path
):
    tables = Tables(spark, corpus_dir)
    rows = text.learn_segmenter(spark, corpus_dir).collect()
    tokens_by_doc = {row[:2]: row.tokens for row in rows}
    for article in read_table_rows(corpus_dir, "articles"):
        expected_text = "".join(brute_force.segment_longest_match(article["text"], []))
        assert (
            "".join(tokens_by_doc.pop(("articles", article["doc_id"]))) == expected_text
        )
    span_pairs = [
        (
            get_han_spans(row["tokens"]),
            get_han_spans(tokens_by_doc["segmented_docs", row["doc_id"]]),
        )
        for row in read_table_rows(corpus_dir, "segmented_docs")
        if row["published_at"] and row["published_at"].date() >= HELD_OUT_FROM
    ]
    f1 = (
        2
        * sum(len(a & b) for a, b in span_pairs)
        / sum(len(a) + len(b) for a, b in span_pairs)
    )

    documents = tables.token_lists("published_at")
    segmenter, accuracy = train_segmenter(
        documents, tables.lexicon, HELD_OUT_FROM, str(tmp_path)
    )
    assert len(span_pairs) == len(tokens_by_doc) and accuracy.f1 == pytest.approx(f1)
    held_out_df = concat_tokens(split_by_date(documents, HELD_OUT_FROM)[1])
    baseline_df = segment_by_context(
        held_out_df, tables.lexicon.words(MAIN, USER, MEASURE)
    )
    assert f1 > max(0.97, evaluate_segmentation(baseline_df, segmenter.words).f1)
    assert accuracy.unseen_recall >= 0.5
