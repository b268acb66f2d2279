"""Test data builders and helpers shared across test modules."""

import random

import numpy as np

from topicloom.lda.model import TopicModel
from topicloom.operators.word_sets import Lexicon
from topicloom.runtime.batches import create_local_dataframe

TOKENS_SCHEMA = "doc_id bigint, tokens array<string>"
TERMS_SCHEMA = "term_id int, term string, mass array<double>"


def make_texts_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def make_documents_df(spark, token_lists):
    return create_local_dataframe(spark, enumerate(token_lists), TOKENS_SCHEMA)


def make_lexicon(spark, **words_by_kind):
    rows = [
        (kind, kind, word) for kind, words in words_by_kind.items() for word in words
    ]
    return Lexicon(
        create_local_dataframe(
            spark, rows, "file_name string, kind string, entry string"
        )
    )


def make_model(spark, mass, settings):
    """Build a topic model with terms named ``w0``, ``w1`` and so on."""
    rows = [
        (term_id, f"w{term_id}", row)
        for term_id, row in enumerate(np.asarray(mass, float))
    ]
    return TopicModel.from_terms(
        settings, create_local_dataframe(spark, rows, TERMS_SCHEMA)
    )


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def collect_column(df, column="tokens"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def make_synthetic_token_lists(count=90, blocks="abc"):
    """Sample each document from one vocabulary block. Terms are prefixed with the block letter."""
    rng = random.Random(1)
    return [
        [f"{blocks[i % len(blocks)]}{rng.randrange(20)}" for _ in range(40)]
        for i in range(count)
    ]


def collect_term_masses(model):
    """Return the model's terms and term-topic matrix, ordered by term id."""
    table = model.terms.toArrow().sort_by("term_id")
    return table["term"].to_pylist(), np.array(table["mass"].to_pylist())


def get_top_term_blocks(terms, mass):
    """Return the vocabulary blocks of each topic's top ten terms by weight."""
    top_term_ids = np.argsort(-np.array(mass), axis=0)[:10].T
    return sorted(
        "".join(sorted({terms[i][0] for i in term_ids})) for term_ids in top_term_ids
    )
