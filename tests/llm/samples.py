"""Edge-case rows that every operator must handle, and helpers to build and read test tables."""

import random
import re

import pyarrow.parquet as pq

from topicloom.runtime.batches import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Synthetic test data: empty and blank texts, and texts with unusual whitespace or characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two words",
    "ÉCOLE École école 中文没有空格 😀😀 naïve word line　wide   x",
    "it's we'll  they'RE\n\n\nindented   \n  code\t{x1=23;}'s \x00\x1f\x1c \x85 end ",
    "<|endoftext|> is only text",
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS_SCHEMA = (
    "score string, result int, quality string, toxicity string, listed int, text_hash string,"
    " node string, id string, row string, segment int, `a.b` array<int>"
)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_dataframe(spark, rows, schema)


def make_df_with_conflicting_columns(spark, rows, schema=DOCUMENTS_SCHEMA):
    extra_values = ("s", 1, "q", "t", 2, "h", "n", "i", "r", 3, [4])
    return table(
        spark,
        [(*row, *extra_values) for row in rows],
        f"{schema}, {CONFLICTING_COLUMNS_SCHEMA}",
    )


def read_parquet_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_same_rows(actual, expected):
    """Compare rows as multisets, since they may contain nulls and duplicates."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_random_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_min_reachable_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component, given ``edges``."""
    components = {node: {node} for node in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components.values()
    ]
