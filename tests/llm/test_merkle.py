from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length, lit, when

from tests.comparing import get_shuffled_columns
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
)
from topicloom.llm.manifests import Manifest
from topicloom.llm.merkle import (
    TreeShape,
    root_from_witness,
    leaf_digest,
    build_merkle_manifest,
    concat_sibling_digests,
)
from topicloom.llm.witnesses import Frontier

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
FIELDS = ["doc_id", "source", "text"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_reference_tree(nodes, arity):
    """Build a Merkle tree level by level and return its root and each leaf's witness."""
    positions, witnesses = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for witness, pos in zip(witnesses, positions):
            start = pos - pos % arity
            witness.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            digest(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], witnesses


def build_reference_manifest(rows, arity=16):
    """Return ``(doc_id, leaf, subroot, root, witness)`` for each ``(doc_id, source, ...)`` row."""

    def sort_key(row):
        doc_id, source = row[:2]
        nulls_first = (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )
        return *nulls_first, plain_leaf(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_reference_tree(list(map(plain_leaf, group)), arity) for group in groups
    ]
    root, subroot_witnesses = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], plain_leaf(row), subroot, root, witness + subroot_witness)
        for group, (subroot, witnesses), subroot_witness in zip(
            groups, subtrees, subroot_witnesses
        )
        for row, witness in zip(group, witnesses)
    ]


def collect_manifest_rows(manifest_df):
    return [(*row[:-1], list(map(tuple, row.witness))) for row in manifest_df.collect()]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_incremental_appends_match_reference_tree(arity):
    for size in [*range(1, 40), 255, 256, 257, 272, 273]:
        leaves = [digest(str(i)) for i in range(size)]
        frontier, witnesses = Frontier(arity), [[] for _ in leaves]
        for leaf, witness in zip(leaves, witnesses):
            frontier.append(leaf, witness)
        root = frontier.close()
        steps = [[frontier.steps[index] for index in witness] for witness in witnesses]
        assert (root, steps) == build_reference_tree(leaves, arity)


def test_witness_grows_as_sibling_subtrees_complete():
    frontier, witness, lengths = Frontier(2), [], []
    frontier.append("a", witness)
    for leaf in "bcdefgh":
        frontier.append(leaf)
        lengths.append(len(witness))
    assert lengths == [1, 1, 2, 2, 2, 2, 3] and len(frontier.steps) == 3
    assert frontier.steps[:2] == [("", "b"), ("", digest("cd"))]


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 2), TreeShape(16, 3)])
def test_manifest_matches_reference_around_block_boundaries(spark, shape):
    sizes = [1, 2, 3, 4, 5, 8, 9, 10, 16, 17, 28]
    rows = [
        (7 * i - size, f"s{size}", make_random_text(i, 3))
        for size in sizes
        for i in range(size)
    ]
    manifest_df = build_merkle_manifest(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).repartition(3), FIELDS, shape=shape
    )
    assert_same_rows(
        collect_manifest_rows(manifest_df), build_reference_manifest(rows, shape.arity)
    )


def test_handles_edge_case_rows_and_skewed_source_without_broadcasts(
    spark, tiny_broadcasts
):
    sources = [None, "", "Z", "a", "￿", "\U0001f600", "é"]
    rows = [
        (i, sources[i % 7], text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 200_000)])
    ]
    rows += [
        (None, None, None),
        (None, "a", "x"),
        (3, "a", "tied"),
        *[(5, "hot", "same")] * 300,
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, rows, SOURCE_DOCUMENTS_SCHEMA
    ).withColumns(
        {
            name: lit(0)
            for name in ("leaf", "root", "digest", "place", "tree", "group", "cargo")
        }
    )
    manifest_df = build_merkle_manifest(docs_df, FIELDS, shape=TreeShape(16, 2))
    assert_same_rows(collect_manifest_rows(manifest_df), build_reference_manifest(rows))


def test_empty_input_produces_empty_manifest(spark):
    manifest_df = build_merkle_manifest(
        table(spark, [], SOURCE_DOCUMENTS_SCHEMA), FIELDS
    )
    assert manifest_df.columns == ["doc_id", "leaf", "subroot", "root", "witness"]
    assert not manifest_df.collect()


def test_only_modified_rows_fail_witness_verification(spark):
    rows = [
        (i, f"s{i % 3}", None if i == 4 else make_random_text(i, 5)) for i in range(60)
    ]
    manifest_df = build_merkle_manifest(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA), FIELDS
    )
    assert "text" not in get_shuffled_columns(manifest_df)
    rows[4], rows[9], rows[20] = (
        (4, "s1", ""),
        (9, "s1", rows[9][2]),
        (20, "s2", "other"),
    )
    verification_df = manifest_df.join(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA), "doc_id"
    ).select(
        "doc_id",
        (root_from_witness(leaf_digest(*FIELDS), col("witness")) == col("root")).alias(
            "intact"
        ),
        length(concat_sibling_digests(col("witness"))).alias("n_digits"),
    )
    actual = verification_df.collect()
    assert sorted(row.doc_id for row in actual if not row.intact) == [4, 9, 20]
    assert {row.n_digits // 64 for row in actual} == {15 + 1 + 2, 3 + 1 + 2}


def test_tree_shape_rejects_arity_of_one():
    with pytest.raises(ValueError, match="arity"):
        TreeShape(arity=1)


def test_audit_reports_status_per_id(spark, tmp_path):
    rows = [(i, f"s{i % 2}", make_random_text(i, 5)) for i in range(5)] + [
        (None, None, None)
    ]
    rows += [(5, "hot", "")] * 40
    root = build_reference_manifest(rows)[0][3]
    assert (
        Manifest.publish(
            table(spark, rows, SOURCE_DOCUMENTS_SCHEMA), str(tmp_path), FIELDS
        ).root
        == root
    )
    manifest = Manifest.load(spark, str(tmp_path), trusted_root=root)
    # Simulate tampering: modify a row and update its manifest entry's leaf hash to match.
    forged_row = (3, "s1", "rewritten")
    leaf_col = when(col("id") == 3, plain_leaf(forged_row)).otherwise(col("leaf"))
    forged_manifest = replace(
        manifest, entries=manifest.entries.withColumn("leaf", leaf_col)
    )
    modified_rows = [
        rows[0],
        (1, "s1", None),
        forged_row,
        *rows[4:-1],
        (9, "s1", "new"),
    ]
    audit_df = forged_manifest.audit(
        make_df_with_conflicting_columns(
            spark, modified_rows, SOURCE_DOCUMENTS_SCHEMA
        ).withColumn("leaf", lit(0))
    )
    assert not {"text", "witness"} & set(get_shuffled_columns(audit_df))
    assert {row.doc_id: row[1:] for row in audit_df.collect()} == {
        **dict.fromkeys([0, 4, None], ("intact", 1, 1)),
        1: ("altered", 1, 1),
        2: ("missing", 1, 0),
        3: ("forged", 1, 1),
        5: ("altered", 40, 39),
        9: ("unlisted", 0, 1),
    }
    assert not manifest.is_whole(table(spark, rows[1:], SOURCE_DOCUMENTS_SCHEMA))
    assert manifest.is_whole(table(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA))


def test_empty_manifest_reports_rows_as_unlisted(spark, tmp_path):
    with pytest.raises(ValueError, match="hashed too"):
        Manifest.publish(
            table(spark, [], SOURCE_DOCUMENTS_SCHEMA), str(tmp_path), ["text"]
        )
    manifest = Manifest.publish(
        table(spark, [], SOURCE_DOCUMENTS_SCHEMA), str(tmp_path), FIELDS
    )
    audit_df = manifest.audit(table(spark, [(1, "s", "text")], SOURCE_DOCUMENTS_SCHEMA))
    assert manifest.root is None and audit_df.collect() == [(1, "unlisted", 0, 1)]
