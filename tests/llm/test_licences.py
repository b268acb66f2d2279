import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
    split_words,
)
from topicloom.llm import queries
from topicloom.llm.licence_notices import NOTICES
from topicloom.llm.licences import scan_licences

GPL = (
    "under the terms of the GNU General Public License as published by the Free Software"
    " Foundation, either version 3 of the License"
)


def collect_matches_by_text(spark, texts):
    scanned_df = scan_licences(
        make_df_with_conflicting_columns(spark, [(None, text) for text in texts])
    )
    return {
        row.text: [tuple(match) for match in row.matches]
        for row in scanned_df.collect()
    }


def build_reference_report(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in queries.BASE_PHRASES.items()
        for phrase_words in [split_words(phrase)]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_each_notice_matches_only_its_own_label(spark):
    label_by_text = {
        f"{make_random_text(n, 9)} {notice} {make_random_text(n, 4)}": label
        for n, (label, notice) in enumerate(NOTICES)
    }
    for text, matches in collect_matches_by_text(spark, label_by_text).items():
        assert [(label, score) for label, _, score in matches] == [
            (label_by_text[text], 1.0)
        ]


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    reworded = GPL.replace("as published by", "as it was issued by")
    cases = {
        reworded: ["gpl-3.0"],
        GPL.replace("version 3", "version 9"): [],
        GPL.replace("General Public", "Public General"): [],
        GPL.replace("either", make_random_text(1, 10)): [],
        f"{make_random_text(2, 5)} GNU General Public License {make_random_text(3, 8)} version 3": [],
        "ends in the MIT": [],
        "License starts the next": [],
    }
    matches_by_text = collect_matches_by_text(spark, cases)
    assert {
        text: [match[0] for match in matches_by_text[text]] for text in cases
    } == cases
    ((_, word_offset, score),) = matches_by_text[reworded]
    assert word_offset == 5 and 0.9 < score < 1


def test_report_matches_reference(spark, corpus_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY cc-by; cc cc by by",
        "cc",
        "by",
        "écc by ALL\nrights_reserved",
    ]
    edge_case_rows = [(None, text) for text in texts * 2] + [
        (-1, make_random_text(0, 200_000) + " General Public License")
    ]
    rows = edge_case_rows + read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.licence_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in actual], [build_reference_report(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in actual
    )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= {
        row.labels for row in actual
    }


def test_accepts_empty_input_and_rejects_notice_without_key_phrases(spark):
    assert scan_licences(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(table(spark, []), [("vague", "some words")])
