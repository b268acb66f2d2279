"""Small tables covering the edge cases that the jobs must handle.

All data, including the malformed text and corrupt files, is synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us")
LAST_MODIFIED = datetime(2025, 6, 1)
WORDS_BY_TOPIC = {
    "data": ["数据", "数据库", "分析", "系统", "spark", "查询", "𠀀𠀁", "索引"],
    "trade": ["公司", "有限公司", "市场", "发布", "17日", "café", "价格", "销售"],
    "life": ["研究", "研究生", "生命", "起源", "细胞", "哈哈", "实验", "科学"],
}
WORDS = [word for words in WORDS_BY_TOPIC.values() for word in words]

EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    " \t\r\n\r\r\n",
    "的了在 null",
    "有限公司在２０２０年发布了数据库分析。",
    "\N{IDEOGRAPHIC SPACE}数 \r\n 据库\r分\n析\n",
    "研究生命起源 17，日 3 10 10 10 KM ５km",
    "ＳＰＡＲＫ Spark CAFÉ İstanbul x&nbsp;y",
    "哈" * 301 + "𠀀𠀁𠀀😀привет〇々",
    "数\N{ZERO WIDTH SPACE}据\N{NO-BREAK SPACE}\N{LINE SEPARATOR}市场\x00\x1f\n\x0b公司",
    *["魑魅魍魉，数据饕餮的饕餮 甲乙丙丁戊己庚辛壬癸子丑寅卯辰巳午未"] * 3,
    *["alpha beta"] * 6,
]
EDGE_CASE_TOKEN_LISTS = [
    None,
    [],
    [None],
    [None, "", " ", "", "null", "NULL", "，", ",", "数据 ", "ＳＰＡＲＫ"],
    [
        "17",
        None,
        "日",
        "日",
        "１７",
        "日",
        "1.5",
        "年",
        "3",
        "10",
        "10",
        "10",
        "10",
        "7\n",
        "年",
        "9",
    ],
    [
        "The",
        "THE",
        "the ",
        "it's",
        "${x}",
        "a\\b",
        "的",
        "的",
        "𠀀𠀁",
        "\N{FULLWIDTH TILDE}",
    ],
    ["nothing", "known"],
    WORDS * 40,
]


def write_edge_case_tables(output_dir, with_documents=True):
    rng = random.Random(7)
    tables = {
        "articles": _make_articles(rng),
        "article_feed": _make_feed(rng),
        "documents": pa.table(
            {"doc_id": [3, 2, 1, 0], "text": [None, "", "A b null", "b c"]}
        ),
        "raw_files": _make_raw_files(),
        "segmented_docs": _make_segmented_docs(rng),
        "matrix_lines": _make_matrix_lines(rng),
    }
    tables["back_issues"] = tables["segmented_docs"][2:].drop_columns(
        ["source", "section"]
    )
    tables["bulletins"] = tables["articles"].select(["doc_id", "text"])
    if not with_documents:
        tables = {name: table[:0] for name, table in tables.items()}
    for name, table in {
        **tables,
        "word_lists": _make_word_lists(),
        **_make_model_tables(rng),
    }.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _sample_topic_words(rng):
    section = rng.choice(list(WORDS_BY_TOPIC))
    words = rng.choices(WORDS_BY_TOPIC[section], k=14) + rng.choices(
        [*WORDS, "的", "新词"], k=8
    )
    rng.shuffle(words)
    return section, words


def _sample_source(rng):
    return rng.choice(["hot"] * 4 + ["Hot", "", None, "a/b"])


def _sample_boundary_timestamp(rng):
    """Sample the first or last microsecond of a month, from a set of months with gaps."""
    return datetime(2025, rng.choice([1, 2, 5, 10, 11]), 1) - timedelta(
        0, 0, rng.randrange(2)
    )


def _make_articles(rng):
    topic_docs = [_sample_topic_words(rng) for _ in range(40)]
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (s, "".join(words)) for s, words in topic_docs
    ]
    names = ["a10", "a9", "B", "𠀀", "\N{FULLWIDTH TILDE}", "a/b"]
    return pa.table(
        {
            "doc_id": [-5, *(2**40 + 3 * i for i in range(1, len(rows)))],
            "path": [f"{names[i % len(names)]} {i}" for i in range(len(rows))],
            "source": [_sample_source(rng) for _ in rows],
            "modified_at": pa.array(
                [*(_sample_boundary_timestamp(rng) for _ in rows[1:]), LAST_MODIFIED],
                TIMESTAMP_TYPE,
            ),
            "section": [section for section, _ in rows],
            "text": [text for _, text in rows],
        }
    )


def _make_feed(rng):
    last_doc_id = 2**40 + 3 * (len(EDGE_CASE_TEXTS) + 39)
    day = timedelta(days=1)
    start = datetime(2026, 1, 1)
    changes = [
        (last_doc_id, "put", LAST_MODIFIED, start, "tie wins"),
        (-5, "put", datetime(2024, 1, 1), start + day, "stale loses"),
        (1, "delete", start + day, start + day, None),
        (1, "put", start, start + 20 * day, "too late"),
        (2, "delete", start, start + 19 * day, None),
        (2, "put", start + day, start + 2 * day, "back 数据"),
        (3, "put", start, start + 18 * day, "lower event"),
        (3, "put", start, start, "higher event"),
        (4, "put", start, start, "passing 市场"),
        (4, "put", start + 17 * day, start + 17 * day, None),
        (2**40 + 15, "delete", start, start + day + timedelta(0, 0, 1), None),
    ]
    for _ in range(30):
        modified_at = start + rng.randrange(15) * day
        text = "".join(_sample_topic_words(rng)[1])
        changes.append(
            (
                rng.randrange(10, 22),
                "put",
                modified_at,
                modified_at + rng.randrange(4) * day,
                text,
            )
        )
    rows = [
        dict(
            event_id=event_id,
            doc_id=doc_id,
            path=f"feed/{event_id}",
            source=_sample_source(rng),
            op=op,
            modified_at=modified_at,
            arrived_at=arrived_at,
            text=text,
        )
        for event_id, (doc_id, op, modified_at, arrived_at, text) in enumerate(
            changes, start=-2
        )
    ]
    return pa.Table.from_pylist(rows + rows[::3])


def _make_raw_files():
    files = {
        "top.txt": "数据库\r\n分析\r\r市场\n".encode(),
        "_hidden/.dot": "\N{ZERO WIDTH NO-BREAK SPACE}研究生命\n\n".encode(),
        "_hidden/.dot.crc": "".join(WORDS).encode(),
        "a b/a%20b+c/中文/[x]{y}*:1.gz": "公司 a\N{LINE SEPARATOR}b".encode(),
        "a b/empty": b"",
        "a b/copy": "数据库\r\n分析\r\r市场\n".encode(),
        "bad/legacy": "数据".encode("gb18030"),
        "bad/wide": "数据".encode("utf-16"),
        "bad/cut": "数据".encode()[:-1],
        "bad/surrogate": b"\xed\xa0\x80",
        "bad/overlong": b"\xc0\xaf",
        "bad/too_high": b"\xf4\x90\x80\x80",
    }
    return pa.table({"path": list(files), "content": list(files.values())})


def _make_segmented_docs(rng):
    topic_docs = [_sample_topic_words(rng) for _ in range(45)]
    rows = (
        [(None, tokens) for tokens in EDGE_CASE_TOKEN_LISTS]
        + topic_docs
        + [topic_docs[0]] * 25
    )
    timestamps = [
        None if i % 9 == 0 else _sample_boundary_timestamp(rng)
        for i in range(len(rows))
    ]
    return pa.table(
        {
            "doc_id": rng.sample(range(-(2**41), 2**41), len(rows)),
            "source": ["only empty", *(_sample_source(rng) for _ in rows[1:])],
            "published_at": pa.array(timestamps, TIMESTAMP_TYPE),
            "section": [section for section, _ in rows],
            "tokens": [tokens for _, tokens in rows],
        }
    )


def _make_matrix_lines(rng):
    edge_case_lines = [None, "", "   ", "\t", " 1 2 3 0", "1  2 3 0", "1 2 3 0  "]
    edge_case_lines += ["1 2", "1 2 3 4 5", "0 0 0 0"]
    cells = [
        "-1",
        "+1",
        "NaN",
        "1e999",
        "9" * 310,
        "1,5",
        "１",
        ".5",
        "5.",
        "1d",
        "1.0E1",
        "1e-999",
    ]
    valid_lines = [f"{rng.randrange(9)} 0.5 {rng.randrange(3)}.0 0" for _ in range(20)]
    lines = edge_case_lines + [f"1 {cell} 2 0" for cell in cells] + valid_lines
    names = [["b", "a10", "a9"][i % 3] for i in range(len(lines))]
    return pa.table(
        {"file_name": names, "line_no": range(len(lines), 0, -1), "line": lines}
    )


def _make_word_lists():
    dirty_entries = [None, "", " 魍 ", "\t的", "a股", "的饕\N{IDEOGRAPHIC SPACE}"]
    word_lists = {
        ("main.txt", "main"): [*WORDS, *WORDS[:3], *dirty_entries],
        ("user.txt", "user"): [
            "数据库分析",
            "数据",
            "甲乙丙丁戊己庚辛壬癸子丑寅卯辰巳午",
            "ALPHABETA",
            "x",
        ],
        ("units.txt", "measure"): [
            "年",
            "月",
            "日 ",
            "KM",
            "10",
            *"个只件次张条位元米吨克斤",
        ],
        ("one.txt", "stop"): [
            "The",
            "the",
            "的",
            "it's",
            "${x}",
            "a\\b",
            "ＳＰＡＲＫ",
            *WORDS[::3],
        ],
        ("two.txt", "stop"): ["the ", "市场", "unused", "，"],
        ("blank.txt", "stop"): [" ", None],
    }
    return pa.Table.from_pylist(
        [
            {"file_name": name, "kind": kind, "entry": entry}
            for (name, kind), entries in word_lists.items()
            for entry in entries
        ]
    )


def _make_model_tables(rng):
    models = {
        "news_em": ("em", [1.5] * 4, 1.1, [*WORDS, "", " ", "never used"]),
        "legacy_em": ("em", [3.0] * 2, 1.2, WORDS[3:11]),
        "news_online": (
            "online",
            [0.8, 0.9, 1.4],
            0.2,
            [*WORDS[::-1][:13], "never used"],
        ),
    }
    terms = []
    for name, (_, alpha, _, vocabulary) in models.items():
        for index, term in enumerate(vocabulary):
            mass = [rng.choice([0.0001, 0.5, 2.0]) for _ in alpha]
            if term in WORDS[1:]:
                mass[WORDS.index(term) // 8 % len(alpha)] = rng.choice([20.0, 40.0])
            elif term == WORDS[0]:
                mass = [0.0001] * len(alpha)
            terms.append(
                {"model_name": name, "term_index": index, "term": term, "mass": mass}
            )
    optimizers, alphas, betas, _ = zip(*models.values())
    settings = {
        "model_name": list(models),
        "optimizer": optimizers,
        "k": pa.array(map(len, alphas), pa.int32()),
        "alpha": alphas,
        "beta": betas,
        "max_iterations": pa.array([50, 20, 20], pa.int32()),
        "saved_at": pa.array([datetime(2024, 1, 1)] * 3, TIMESTAMP_TYPE),
    }
    table = pa.Table.from_pylist(rng.sample(terms, len(terms)))
    model_terms = table.set_column(
        1, "term_index", table["term_index"].cast(pa.int32())
    )
    return {"saved_models": pa.table(settings), "model_terms": model_terms}
