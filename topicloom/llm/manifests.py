"""Persist a dataset's Merkle manifest and audit copies of the dataset against it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, isnull, lit, when

from topicloom.llm.merkle import (
    TreeShape,
    root_from_witness,
    leaf_digest,
    build_merkle_manifest,
)
from topicloom.runtime.storage import scratch_scope
from topicloom.runtime.versions import VersionedFolder

INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNLISTED = "unlisted"
FORGED = "forged"


@dataclass(frozen=True)
class Manifest:
    """Merkle ``entries(id, leaf, subroot, root, witness)`` and the settings to recompute them.

    Only ``root`` needs to be shared over a trusted channel. It is ``None`` for an empty dataset.
    """

    entries: DataFrame
    root: str | None
    fields: Sequence[str]
    group: str
    key: str
    shape: TreeShape

    @classmethod
    def publish(
        cls,
        rows: DataFrame,
        path: str,
        fields: Sequence[str],
        group: str = "source",
        key: str = "doc_id",
        shape: TreeShape = TreeShape(),
    ) -> Manifest:
        """Publish a manifest at ``path``. See :func:`build_merkle_manifest` for edge cases."""
        if key not in fields:
            raise ValueError(
                f"{key} must be hashed too, or a witness would prove any row's id"
            )
        spark = rows.sparkSession
        metadata = {"fields": list(fields), "group": group, "key": key}
        with scratch_scope(spark), VersionedFolder(spark, path).publish(
            **metadata
        ) as version:
            entries = build_merkle_manifest(
                rows, fields, group, key, [col(key).alias("id")], shape
            )
            version.write_table(entries, options={"compression": "zstd"})
            version.info.update(root=_get_root(version.table()), shape=asdict(shape))
        return cls.load(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load the manifest at ``path``. If given, ``trusted_root`` overrides the stored root."""
        version = VersionedFolder(spark, path).current()
        root = trusted_root or version.info["root"]
        shape = TreeShape(**version.info["shape"])
        return cls(version.table(), **{**version.info, "root": root, "shape": shape})

    def audit(self, df: DataFrame) -> DataFrame:
        """Return ``status``, ``n_listed`` and ``n_found`` for each id in the manifest or ``df``.

        An id is ``forged`` if an entry's witness (Merkle proof) fails to verify against the root,
        ``missing`` if absent from ``df``, ``unlisted`` if absent from the manifest, ``altered`` if
        its rows differ in any field or in duplicate count, and ``intact`` otherwise. Null is treated
        as a regular id, and other columns are ignored. Witnesses are verified map-side, so only
        digests are shuffled.
        """
        is_verified = root_from_witness(col("leaf"), col("witness")).eqNullSafe(
            self.root
        )
        expected = self.entries.select("id", "leaf", is_verified.alias("proven"))
        actual = df.select(self.key, leaf_digest(*self.fields), lit(None))
        leaf_counts = (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(
                count("proven").alias("listed"),
                count_if(isnull("proven")).alias("found"),
                every("proven").alias("proven"),
            )
        )
        n_listed = F.sum("listed")
        n_found = F.sum("found")
        status = (
            when(~every("proven"), FORGED)
            .when(n_found == 0, MISSING)
            .when(n_listed == 0, UNLISTED)
            .when(every(col("listed") == col("found")), INTACT)
            .otherwise(ALTERED)
        )
        return leaf_counts.groupBy(col("id").alias(self.key)).agg(
            status.alias("status"), n_listed.alias("n_listed"), n_found.alias("n_found")
        )

    def is_whole(self, df: DataFrame) -> bool:
        """Return whether the Merkle root recomputed from ``df`` matches the manifest's root.

        Unlike :meth:`audit`, this detects rows missing from both the manifest and ``df``.
        """
        with scratch_scope(df.sparkSession):
            id_cols = [col(self.key).alias("id")]
            entries = build_merkle_manifest(
                df, self.fields, self.group, self.key, id_cols, self.shape
            )
            return _get_root(entries) == self.root


def _get_root(entries: DataFrame) -> str | None:
    first_row = entries.select("root").first()
    return first_row.root if first_row else None
