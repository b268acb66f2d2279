from itertools import accumulate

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
from tests.comparing import collect_rows, get_shuffled_columns, read_table_rows
from topicloom.functions.tokens import STOP_WORDS
from topicloom.operators import segmentation
from topicloom.operators.analysis import Analyzer, drop_listed_words, merge_quantities
from topicloom.operators.cutting import cut_cheapest, cut_longest, index_words
from topicloom.operators.segmentation import segment, segment_by_context
from topicloom.operators.word_sets import MAIN, MEASURE, USER
from topicloom.queries import text
from topicloom.sources.tables import Tables

SENTENCE = "有限公司在２０２０年发布了数据库分析。"
BUSINESS_WORDS = ["数据", "数据库", "分析", "公司", "有限公司", "发布"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("甲乙丙𠀀aZＺ７é ，\n😀", max_size=30), max_size=4),
    st.lists(st.text("甲乙丙𠀀a", min_size=1, max_size=4), max_size=12),
)
def test_longest_match_agrees_with_brute_force(texts, words):
    tokens = cut_longest(pa.array(texts, pa.string()), index_words(words)).to_pylist()
    assert tokens == [brute_force.segment_longest_match(text, words) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("甲乙丙", max_size=10),
    st.dictionaries(
        st.text("甲乙丙", min_size=1, max_size=4), st.integers(1, 9), max_size=12
    ),
)
def test_cut_cheapest_finds_minimum_cost_segmentation(han_run, costs):
    def word_cost(word):
        return costs.get(word, 10 if len(word) == 1 else float("inf"))

    def min_cost(suffix):
        lengths = range(1, len(suffix) + 1)
        return min(
            (word_cost(suffix[:n]) + min_cost(suffix[n:]) for n in lengths), default=0
        )

    dictionary = index_words(list(costs), list(costs.values()))
    (tokens,) = cut_cheapest(pa.array([han_run]), dictionary, 10, 5).to_pylist()
    assert "".join(tokens) == han_run
    assert sum(map(word_cost, tokens)) == min_cost(han_run)


def test_words_and_han_runs_have_no_length_limit(spark):
    long_word = "甲乙" * 1500
    lexicon = make_lexicon(spark, main=[long_word, "哈哈"])
    segmented_df = segment(
        make_texts_df(spark, [long_word + "哈" * 100_001]), lexicon.words(MAIN)
    )
    assert collect_column(segmented_df) == [[long_word, *["哈哈"] * 50_000, "哈"]]


def test_han_text_splits_into_characters_without_dictionary(spark):
    assert collect_column(segment(make_texts_df(spark, ["数据 Big-Data", None]))) == [
        ["数", "据", "big", "data"],
        [],
    ]


def test_quantities_merge_across_null_tokens(spark):
    documents = make_documents_df(
        spark, [["a", None, "17", None, "日", "日", None], None]
    )
    merged_df = merge_quantities(
        documents, make_lexicon(spark, measure=["日"]).words(MEASURE)
    )
    assert collect_column(merged_df) == [["a", "17日", "日"], []]


def test_large_stop_list_filters_without_shuffle(spark):
    stop_words = make_lexicon(spark, stop=[f"w{n}" for n in range(6_000)]).words("stop")
    filtered_df = drop_listed_words(
        make_documents_df(spark, [["W1", "w6000", None, "w5999", "x"], None]),
        stop_words,
    )
    assert not get_shuffled_columns(filtered_df) and collect_column(filtered_df) == [
        ["w6000", "x"],
        [],
    ]


def test_there_are_38_built_in_stop_words():
    assert len(set(STOP_WORDS)) == len(STOP_WORDS) == 38


@pytest.mark.parametrize(
    ("user", "options", "source", "expected"),
    [
        ([], {}, SENTENCE, "有限公司 2020年 发布 数据库 分析"),
        (["数据库分析"], {}, SENTENCE, "有限公司 2020年 发布 数据库分析"),
        ([], {"use_stop_lists": True}, SENTENCE, "有限公司 2020年 数据库 分析"),
        ([], {}, "数 \n据 数据", "数据"),
        ([], {"distinct": False}, "数 \n据 数据", "数据 数据"),
        ([], {"mend_lines": False}, "数\n据 big\ndata", "数 据 big data"),
    ],
)
def test_analyzer_options(spark, user, options, source, expected):
    lexicon = make_lexicon(
        spark, main=BUSINESS_WORDS, user=user, measure=["年"], stop=["发布"]
    )
    analyzed_df = Analyzer(lexicon, **options).analyze(make_texts_df(spark, [source]))
    assert collect_column(analyzed_df) == [expected.split()]


EXPECTED_SEGMENTATIONS = {
    "研究生命起源": "研究 生命 起源",
    "研究生研究起源": "研究生 研究 起源",
    "结合成分子": "结合 成 分子",
    "分子，结合，成，分子": "分子 结合 成 分子",
    "三百二十个分子，3.5吨，1,200个，1,2": "三百二十个 分子 3.5吨 1,200个 1 2",
    "Mail a.b@example.org, C++ v2.0-RC1. x&nbsp;y": "mail a.b@example.org c++ v2.0-rc1 x nbsp y",
    "４８．０吨．Ｖ２．１－ＲＣ．．７，１００ Ｃ＋＋": "48.0吨 v2.1-rc 7 100 c++",
    "#tag#分子 c#": "tag 分子 c#",
    None: "",
}


def segment_examples_by_context(spark):
    words = [
        "研究",
        "研究生",
        "生命",
        "起源",
        "结合",
        "合成",
        "成分",
        "分子",
        "成",
        "子",
    ]
    lexicon = make_lexicon(spark, main=words + BUSINESS_WORDS, measure=["个", "吨"])
    segmented_df = Analyzer(lexicon, by_context=True).words(
        make_texts_df(spark, EXPECTED_SEGMENTATIONS)
    )
    return [" ".join(tokens) for tokens in collect_column(segmented_df)]


def test_context_segmentation_resolves_overlaps_and_preserves_compound_tokens(spark):
    assert segment_examples_by_context(spark) == list(EXPECTED_SEGMENTATIONS.values())


def test_context_segmentation_is_unchanged_above_broadcast_limit(
    spark, tiny_broadcasts
):
    assert segment_examples_by_context(spark) == list(EXPECTED_SEGMENTATIONS.values())


def test_context_segmentation_has_higher_recall_than_longest_match(spark, corpus_dir):
    gold_token_lists = [
        [
            token
            for token in row["tokens"] or []
            if token and regex.fullmatch(r"\p{Han}+", token)
        ]
        for row in read_table_rows(corpus_dir, "segmented_docs")
    ]
    unsegmented_df = make_texts_df(spark, map("".join, gold_token_lists))
    dictionary = Tables(spark, corpus_dir).lexicon.words(MAIN, USER)

    def to_spans(tokens):
        return set(zip(accumulate(map(len, tokens)), tokens))

    def count_missed_tokens(segmenter):
        predicted = collect_column(segmenter(unsegmented_df, dictionary))
        return sum(
            len(to_spans(gold) - to_spans(tokens))
            for gold, tokens in zip(gold_token_lists, predicted)
        )

    assert count_missed_tokens(segment_by_context) < min(
        count_missed_tokens(segment), 0.05 * sum(map(len, gold_token_lists))
    )


def test_ambiguity_resolution_preserves_characters(spark, data_dir):
    def collect_characters_by_doc(query):
        rows = collect_rows(query(spark, data_dir))
        return {
            r["doc_id"]: regex.sub("[-.,@_&+#']", "", "".join(r["tokens"]))
            for r in rows
        }

    assert collect_characters_by_doc(
        text.segment_resolving_ambiguity
    ) == collect_characters_by_doc(text.segment_text)


def test_large_dictionary_does_not_increase_text_batch_size(spark, monkeypatch):
    words = [f"数{chr(code)}" for code in range(0x4E00, 0x6E00)]
    monkeypatch.setattr(segmentation, "_BYTES_AT_A_TIME", 60)

    def report_batch_size(texts, _):
        return pa.array([[str(len(texts))]] * len(texts))

    texts = make_texts_df(spark, words[:300])
    dictionary = index_words(words)
    sizes = collect_column(
        segmentation._segment_with_broadcast(texts, dictionary, report_batch_size)
    )
    assert max(int(size) for (size,) in sizes) == 10
    tokens = cut_longest(pa.array([f"{words[0]}数龙{words[-1]}"]), dictionary)
    assert tokens.to_pylist() == [[words[0], "数", "龙", words[-1]]]
