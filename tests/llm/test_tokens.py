import hashlib
import random
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
)
from topicloom.llm import byte_bpe, queries, stream_vbyte
from topicloom.llm.pretokens import (
    SPLIT_PATTERN,
    CachedEncoder,
    split_at_pretoken_boundaries,
    resolve_tokenizer_path,
)
from topicloom.llm.rank_queue import BpeMerger, RankQueue
from topicloom.llm.texts import Texts
from topicloom.llm.token_files import read_token_files, write_token_files
from topicloom.llm.unicode_classes import pinned_split_pattern
from topicloom.runtime.versions import VersionedFolder

EDGE_CASE_CHARS = " \n\n\r\t'sltA1.,é中😀 　 \x85\x1c—٣"


def make_edge_case_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(40))) for _ in range(500)
    ]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def reference_bpe_encode(ranks, word):
    parts = [bytes([value]) for value in word]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@given(st.sets(st.integers(0, 299_999)))
@settings(deadline=None)
def test_rank_queue_returns_ranks_in_ascending_order(queued_ranks):
    queue = RankQueue(300_000)
    for rank in queued_ranks:
        queue.open(rank, [0])
    for rank in sorted(queued_ranks):
        assert queue.lowest() == rank
        queue.close(rank)


@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, min_size=6
    ),
    st.lists(st.text("ab", max_size=40).map(str.encode)),
)
@settings(deadline=None, max_examples=300)
def test_bpe_merge_matches_reference_even_if_longer_tokens_rank_first(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    batch = Texts.joining(words)
    ids, _ = BpeMerger(ranks).merge(batch.data, batch.offsets)
    assert ids.tolist() == [
        rank for word in words for rank in reference_bpe_encode(ranks, word)
    ]


@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
@settings(deadline=None, max_examples=500)
def test_splitting_at_pretoken_boundaries_preserves_regex_matches(texts):
    chunks = split_at_pretoken_boundaries(
        Texts.joining([text.encode() for text in texts])
    ).values
    actual = [
        match
        for chunk in chunks
        for match in regex.findall(SPLIT_PATTERN, chunk.decode())
    ]
    assert actual == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


def test_cached_encoder_is_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr("topicloom.llm.pretokens._CACHE_BYTES", 300)
    cache_misses = []

    def fake_encode(chunks):
        cache_misses.extend(chunks)
        return Texts.joining([chunk * 2 for chunk in chunks])

    encode = CachedEncoder(fake_encode)
    for seed in range(20):
        words = [
            b"first",
            *(b" %d" % n for n in random.Random(seed).choices(range(40), k=30)),
        ]
        assert list(encode(Texts.joining([b"".join(words)]))) == [
            b"".join(w * 2 for w in words)
        ]
    assert cache_misses.count(b"first") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_round_trip_report_matches_tiktoken(spark, sample_dir, ranks, tmp_path):
    long_pretokens = [
        "a" * 20_001,
        "".join(random.Random(1).choices("etaoinshr", k=20_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_edge_case_texts(),
        *long_pretokens,
        make_random_text(0, 100_000),
        "\u0558's",
    ]
    rows = [(None, text) for text in texts] + read_parquet_rows(
        sample_dir, "documents", "doc_id", "text"
    )
    make_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    reference_encoder = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (packed(ids), (text or "").encode())
            ),
        )
        for doc_id, text in rows
        for ids in [reference_encoder.encode_ordinary(text or "")]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, str(tmp_path)).collect(), expected)


def test_split_pattern_matches_tiktoken_for_every_code_point():
    # Byte pairs only merge within a regex match, so the token IDs reveal the match boundaries.
    byte_tokens = [bytes([value]) for value in range(256)]
    tokens = byte_tokens + [
        byte + suffix for byte in byte_tokens for suffix in (b"a", b"1")
    ]
    merges = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
    characters = [
        chr(code) for code in range(128, sys.maxunicode + 1) if code >> 11 != 0x1B
    ]
    for suffix in "a1":
        text = f"{suffix}\n".join([*characters, ""])
        matches = regex.findall(pinned_split_pattern(), text)
        actual_splits = [match == suffix for match in matches if match.endswith(suffix)]
        ids = np.array(reference_encoder.encode_ordinary(text))
        assert (
            actual_splits
            == (ids[np.flatnonzero(ids == ord("\n")) - 1] == ord(suffix)).tolist()
        )


def test_long_pretoken_peak_memory_is_under_40x_input_size(ranks, monkeypatch):
    monkeypatch.setattr("topicloom.llm.rank_queue._POSITIONS_AT_A_TIME", 1 << 12)
    merger = BpeMerger(ranks)
    data = b"thereabouts" * 6_000
    tracemalloc.start()
    ids, _ = merger.merge(data, np.array([0, len(data)]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * len(data)
    assert ids[:10].tolist() == reference_bpe_encode(ranks, data[:110])[:10]


def test_decode_restores_arbitrary_bytes_and_preserves_other_columns(spark, ranks):
    # Deliberately includes invalid UTF-8 and a single 300,000-byte pre-token.
    rows = [(1, b"caf\xe9 \xff\xfe"), (1, b"ab" * 150_000), (2, None)]
    docs_df = make_df_with_conflicting_columns(spark, rows, "ids bigint, text binary")
    decoded_rows = byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks).collect()
    assert [(row.decoded, row["a.b"]) for row in decoded_rows] == [
        (text or b"", [4]) for _, text in rows
    ]
    assert byte_bpe.encode(table(spark, []), ranks).collect() == []
    with pytest.raises(PythonException):
        byte_bpe.decode(
            table(spark, [(packed([60_000]),)], "ids binary"), ranks
        ).collect()


def test_stream_vbyte_control_bytes_encode_lengths():
    control, data = stream_vbyte.pack(np.array([1, 256, 65_536, 1 << 24]))
    assert control.tolist() == [0b11100100] and data.tolist() == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
    ]


@given(st.lists(st.tuples(*[st.integers(0, (1 << 32) - 1)] * 4)))
@settings(deadline=None)
def test_stream_vbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert np.array_equal(stream_vbyte.unpack(*stream_vbyte.pack(values)), values)


def test_token_file_report_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts(), make_random_text(0, 120_000)]
    rows = [(-7 * n - 1, text) for n, text in enumerate(texts)] + [
        (1 << 60, "twice")
    ] * 2
    rows = sorted(
        rows + read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ) + [(None, "last")]
    make_df_with_conflicting_columns(spark, rows[::-1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(
            queries.TOKENIZER_FILE, [row[1] for row in rows]
        ),
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(
        queries.token_file_report(spark, str(tmp_path)).collect(), expected
    )


def test_small_token_files_rank_ids_by_frequency_with_alternate_tokenizer(
    spark, sample_dir, tmp_path
):
    rows = sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    tokenizer_name = "word_bpe_49k.json"
    path = str(tmp_path)
    write_token_files(
        table(spark, rows),
        resolve_tokenizer_path(tokenizer_name),
        path,
        file_bytes=20_000,
    )
    expected = encode_with_reference_tokenizer(
        tokenizer_name, [text for _, text in rows]
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == list(map(packed, expected))
    counts = Counter(token for ids in expected for token in ids)
    ranks_df = (
        VersionedFolder(spark, path)
        .current()
        .table("ranks")
        .filter("n > 0")
        .orderBy("rank")
    )
    assert [row[1:] for row in ranks_df.collect()] == sorted(
        counts.items(), key=lambda x: (-x[1], x[0])
    )
    sizes = [file.stat().st_size for file in tmp_path.rglob("*.tokens")]
    assert len(sizes) > 5 and sum(sizes) < 1.6 * counts.total()


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(
        table(spark, []), resolve_tokenizer_path(queries.TOKENIZER_FILE), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
