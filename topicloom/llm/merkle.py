"""Build a Merkle manifest: a root digest for a dataset and an inclusion proof (witness) per row.

Rows are grouped, for example by source. Each group forms a tree with a ``subroot``, and the
subroots form a top-level tree with the ``root``. Trees are split into aligned blocks, so task size
is independent of group size. A task appends a block's nodes to a :class:`Frontier`; the block roots
are then appended in the same way, and their witnesses extend those of their descendants. Only
digests are shuffled, and a block's shared witness suffix is shuffled once rather than once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from topicloom.llm.witnesses import Frontier
from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import add_global_row_number
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    build_list_array,
    lengths_to_offsets,
    output_schema,
    to_record_batch,
)
from topicloom.runtime.storage import materialize, materialize_columns

_WITNESS_TYPE = "array<struct<left: string, right: string>>"
_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_BLOCK_COLUMNS = ("tree", "subroot", "root")
_WITNESSES_PER_BATCH = 512


@dataclass(frozen=True)
class TreeShape:
    """Tree layout. ``arity`` is the branching factor; ``block_height`` only affects task size."""

    arity: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte count>:<value>``, or ``-`` if null."""

    def encode_field(field: Column | str) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        length_prefixed = concat(octet_length(text).cast("string"), lit(":"), text)
        return coalesce(length_prefixed, lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def root_from_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the root from a leaf and witness. It matches the manifest only if neither changed."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def concat_sibling_digests(witness: Column) -> Column:
    """Concatenate a witness's sibling digests, from the leaf level up and from left to right."""
    return concat_ws(
        "", transform(witness, lambda step: concat(step["left"], step["right"]))
    )


def build_merkle_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group: str = "source",
    order: str = "doc_id",
    keep: Sequence[Column | str] = ("doc_id",),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and ``witness``.

    A leaf is the :func:`leaf_digest` of ``fields``. Leaves are sorted by ``order`` within a group,
    and subroots by ``group``. The last parent in a level may have as few as one child, and a
    group's only leaf is its own subroot. The witness has one ``(left, right)`` step per level and
    can be verified with :func:`root_from_witness`.

    Nulls are treated as values and sort first. Ties on ``order`` are broken by leaf digest, and
    duplicate rows each get a leaf. Strings are hashed in full, and an empty string hashes
    differently from a null. Other columns are ignored, and empty input yields an empty manifest.
    """
    leaves = df.select(
        struct(group).alias("group"),
        col(order).alias("order"),
        leaf_digest(*fields).alias("digest"),
        struct(*keep).alias("cargo"),
        monotonically_increasing_id().alias("row"),
    )
    numbered = add_global_row_number(
        materialize_columns(leaves), ["group", "order", "digest", "row"], "place"
    )
    # A tree's id is the global row number of its first leaf, so it also serves as the sort key.
    trees = materialize(
        numbered.groupBy("group").agg(
            F.min("place").alias("tree"), count("*").alias("size")
        )
    )
    nodes = lookup_join(numbered, trees, "group", spread_by=["place"]).selectExpr(
        "tree", "size", "place - tree AS place", "digest", "cargo"
    )

    def build_top_tree(subroots: DataFrame) -> DataFrame:
        nodes = add_global_row_number(subroots, ["tree"], "place").selectExpr(
            "0L AS tree",
            f"{trees.count()}L AS size",
            "place",
            "digest",
            "tree AS cargo",
        )
        witness_df = _with_witnesses(nodes, shape, _as_root)
        return witness_df.selectExpr(
            "cargo AS tree", "digest AS subroot", "root", "witness"
        )

    witness_df = _with_witnesses(nodes, shape, build_top_tree)
    return witness_df.selectExpr(
        "cargo.*", "digest AS leaf", "subroot", "root", "witness"
    )


def _as_root(roots: DataFrame) -> DataFrame:
    empty_witness = f"CAST(array() AS {_WITNESS_TYPE}) AS witness"
    return roots.selectExpr(
        "tree", "digest AS subroot", "digest AS root", empty_witness
    )


def _with_witnesses(
    nodes: DataFrame, shape: TreeShape, finalize_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``subroot, root, witness`` for ``(tree, size, place, digest, cargo)`` nodes.

    ``finalize_roots`` computes the same three columns for the tree roots, ``(tree, digest)``.
    Multi-block trees recurse with the block roots as nodes and the block index as ``cargo``.
    """
    members = sort_array(collect_list(struct("place", "digest", "cargo"))).alias(
        "members"
    )
    block = expr(f"place div {shape.block_size}").alias("block")
    grouped = nodes.groupBy("tree", "size", block).agg(members)
    blocks = materialize_columns(_with_roots(grouped, shape))
    if blocks.where("block > 0").isEmpty():
        block_witnesses = finalize_roots(blocks.select("tree", "digest")).withColumn(
            "block", expr("0L")
        )
    else:
        # A completed tree passes through as a single-node tree, which adds no witness steps.
        n_blocks = f"(size - 1) div {shape.block_size} + 1 AS size"
        block_roots = blocks.selectExpr(
            "tree", n_blocks, "block AS place", "digest", "block AS cargo"
        )
        block_witnesses = _with_witnesses(
            block_roots, shape, finalize_roots
        ).withColumnRenamed("cargo", "block")
    block_witnesses = materialize(
        block_witnesses.select("tree", "block", "subroot", "root", "witness")
    )
    # Witnesses expand a block about 100x, so partitions must not be sized by input bytes.
    n_partitions = max(
        blocks.rdd.getNumPartitions(),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = blocks.repartition(n_partitions, "tree", "block")
    return _extend_witnesses(
        repartitioned.join(block_witnesses.hint("merge"), ["tree", "block"]),
        nodes,
        shape,
    )


def _with_roots(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    def compute_roots(batch: pa.RecordBatch) -> Columns:
        digests = []
        for members, size in zip(batch["members"], batch["size"].to_pylist()):
            frontier = Frontier(shape.arity)
            for digest in members.values.field("digest").to_pylist():
                frontier.append(digest)
            digests.append(frontier.close(_min_block_height(size, shape)))
        return {"digest": pa.array(digests)}

    return derive_columns(
        blocks,
        compute_roots,
        "digest string",
        dropped=[],
        sized_by="members",
        budget=1 << 16,
    )


def _extend_witnesses(
    blocks: DataFrame, nodes: DataFrame, shape: TreeShape
) -> DataFrame:
    """Explode blocks into nodes, appending the block's witness to each node's in-block steps."""
    added_ddl = f"subroot string, root string, witness {_WITNESS_TYPE}"
    schema = output_schema(nodes.select("tree", "digest", "cargo"), added_ddl)
    arrow_schema = to_arrow_schema(schema)

    def explode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
            members, block_witness = block["members"].values, block["witness"].values
            frontier, witnesses = Frontier(shape.arity), [
                [] for _ in range(len(members))
            ]
            for digest, witness in zip(members.field("digest").to_pylist(), witnesses):
                frontier.append(digest, witness)
            frontier.close(_min_block_height(block["size"].as_py(), shape))
            steps = pa.concat_arrays(
                [pa.array(frontier.steps, _STEP_TYPE), block_witness.cast(_STEP_TYPE)]
            )
            shared_suffix = list(range(len(frontier.steps), len(steps)))
            for start in range(0, len(members), _WITNESSES_PER_BATCH):
                chunk = members[start : start + _WITNESSES_PER_BATCH]
                full_witnesses = [
                    witness + shared_suffix
                    for witness in witnesses[start : start + len(chunk)]
                ]
                indices = np.fromiter(chain.from_iterable(full_witnesses), np.int64)
                columns = {
                    "digest": chunk.field("digest"),
                    "cargo": chunk.field("cargo"),
                    "witness": build_list_array(
                        lengths_to_offsets(list(map(len, full_witnesses))),
                        steps.take(indices),
                    ),
                    **{
                        name: pa.repeat(block[name], len(chunk))
                        for name in _BLOCK_COLUMNS
                    },
                }
                yield to_record_batch(columns, arrow_schema)

    return blocks.mapInArrow(explode_blocks, schema)


def _min_block_height(tree_size: int, shape: TreeShape) -> int:
    """Return the height all blocks must reach, or 0 for a single-block tree, which needs no padding."""
    return shape.block_height if tree_size > shape.block_size else 0
