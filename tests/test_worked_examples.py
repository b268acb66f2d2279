"""Tests of metrics on small inputs with hand-computed expected values."""

from datetime import date
from math import log, sqrt

from pytest import approx

from tests.building import make_documents_df, make_lexicon
from topicloom.operators.lexicon_tuning import phrase_candidates, stop_list_impact
from topicloom.operators.model_quality import section_agreement, topic_coherence
from topicloom.operators.shares import topic_correlations, topic_trends
from topicloom.operators.topic_matching import align_topics
from topicloom.operators.topics import distinctive_terms
from topicloom.operators.word_sets import Lexicon
from topicloom.runtime.batches import create_local_dataframe

MODEL_TERMS_SCHEMA = "model_name string, term string, mass array<double>"
FIRST = [0.9, 0.1]
SECOND = [0.2, 0.8]
NEITHER = [0.0, 0.0]


def assert_rows(df, expected):
    assert [tuple(row) for row in sorted(df.collect())] == [
        approx(row) for row in expected
    ]


def test_topic_coherence(spark):
    terms = create_local_dataframe(
        spark,
        [("m", "a", [3.0]), ("m", "b", [2.0]), ("m", "c", [1.0])],
        MODEL_TERMS_SCHEMA,
    )
    documents = make_documents_df(
        spark, [["a", "b", "a"], ["a", "b"], ["a"], ["a", "c"], ["c"]]
    )
    # Of the four documents containing a, two contain b and one contains c; b and c never co-occur.
    mean = (log(3 / 4) + log(2 / 4) + log(1 / 2)) / 3
    assert_rows(topic_coherence(documents, terms), [("m", 0, 3, mean)])


def test_section_agreement(spark):
    rows = [
        (FIRST, "x"),
        (FIRST, "x"),
        (FIRST, "y"),
        (SECOND, "y"),
        (SECOND, None),
        (NEITHER, "x"),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "weights array<double>, section string"
    )
    topic_entropy = log(4) - 0.75 * log(3)
    section_entropy = log(2)
    joint_entropy = 1.5 * log(2)
    nmi = (topic_entropy + section_entropy - joint_entropy) / (
        (topic_entropy + section_entropy) / 2
    )
    assert_rows(section_agreement(scored_df), [(4, 3 / 4, nmi)])


def test_topic_alignment(spark):
    rows = [
        ("m", "a", [1.0]),
        ("m", "b", [3.0]),
        ("n", "a", [2.0, 0.0]),
        ("n", "b", [0.0, 1.0]),
    ]
    terms = create_local_dataframe(
        spark, [*rows, ("n", "c", [2.0, 2.0])], MODEL_TERMS_SCHEMA
    )
    overlap_a = sqrt(1 / 4 * 1 / 2)
    overlap_b = sqrt(3 / 4 * 1 / 3)
    m_to_n = [("m", 0, "n", 0, overlap_a, False), ("m", 0, "n", 1, overlap_b, True)]
    n_to_m = [("n", 0, "m", 0, overlap_a, True), ("n", 1, "m", 0, overlap_b, True)]
    assert_rows(align_topics(terms), m_to_n + n_to_m)


def test_distinctive_terms(spark):
    rows = [(FIRST, "all a b"), (FIRST, "all a a"), (SECOND, "all b"), (NEITHER, "b")]
    schema = "weights array<double>, tokens array<string>"
    scored_df = create_local_dataframe(
        spark, [(weights, text.split()) for weights, text in rows], schema
    )
    expected = [(0, 1, "a", 2, 2, log(3 / 2)), (1, 1, "b", 1, 2, log(3 / 2))]
    assert_rows(distinctive_terms(scored_df, 2), expected)


def test_topic_correlations(spark):
    rows = [([0.7, 0.1, 0.2],), ([0.5, 0.3, 0.2],), ([0.3, 0.5, 0.2],)]
    correlations = topic_correlations(
        create_local_dataframe(spark, rows, "weights array<double>"), 3
    )
    assert_rows(correlations, [(0, 1, -1, 2), (0, 2, None, 1), (1, 2, None, 0)])


def test_trend_growth_is_null_after_missing_month(spark):
    days = [date(2024, 12, 1), date(2024, 12, 31), date(2025, 1, 1), date(2025, 3, 1)]
    rows = zip([*days, None], [FIRST, SECOND, FIRST, SECOND, FIRST])
    trends = topic_trends(
        create_local_dataframe(spark, rows, "published_at date, weights array<double>"),
        2,
    )
    expected = [
        (days[0], 0, 2, 0.55, None),
        (days[2], 0, 1, 0.9, 0.9 / 0.55),
        (days[3], 0, 1, 0.2, None),
    ]
    assert_rows(trends.filter("topic = 0"), expected)


def test_phrase_candidates(spark):
    documents = make_documents_df(
        spark, [["a", "b"]] * 2 + [["c", "c"]] * 5 + [["a", "c"], ["b"]]
    )
    lexicon_words = make_lexicon(spark, main=["ab"]).words("main")
    # Of eight bigrams, three start with a and two end with b; "c c" is barely above chance.
    expected = [("a", "b", 2, log(2 * 8 / (3 * 2)), True)]
    assert_rows(
        phrase_candidates(documents, lexicon_words, min_count=2, min_ratio=2), expected
    )


def test_stop_list_impact(spark):
    rows = [
        ("one", "The"),
        ("one", "of"),
        ("one", "unused"),
        ("two", "the"),
        ("void", " "),
    ]
    entries_df = create_local_dataframe(spark, rows, "file_name string, entry string")
    lexicon = Lexicon(entries_df.selectExpr("*", "'stop' AS kind"))
    documents = make_documents_df(spark, [["the", "THE", "x"], ["of"], ["x"]])
    expected = [("one", 3, 2, 3, 2, 1), ("two", 1, 1, 2, 1, 0), ("void", 0, 0, 0, 0, 0)]
    assert_rows(stop_list_impact(documents, lexicon), expected)
