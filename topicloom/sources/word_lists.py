"""Read word lists from text files with one word per line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from topicloom.operators.joins import union_all
from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.word_sets import Lexicon
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.files import FileSystem
from topicloom.runtime.storage import materialize
from topicloom.sources.text_files import read_lines


def read_word_files(
    spark: SparkSession, paths_by_kind: Mapping[str, Sequence[str]]
) -> Lexicon:
    """Build a lexicon from files or folders, given as ``{"main": [...], "stop": [...]}``.

    Any kind may be omitted.
    """
    word_lists = [
        _entries(spark, kind, path)
        for kind, paths in paths_by_kind.items()
        for path in paths
    ]
    empty_df = create_local_dataframe(
        spark, [], "file_name string, kind string, entry string"
    )
    return Lexicon(materialize(union_all([empty_df, *word_lists])))


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder verbatim as ``(term_id, term)``, numbered by file name, then line."""
    lines = add_global_row_number(
        read_lines(spark, path), ["file_name", "line_no"], "term_id"
    )
    return lines.selectExpr("int(term_id)", "line AS term")


def _entries(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read entries with the full path as ``file_name``, since names can repeat across folders."""
    is_folder = FileSystem(spark, path).file_size(path) is None
    full_path = (
        concat(lit(f"{path.rstrip('/')}/"), "file_name") if is_folder else lit(path)
    )
    lines = read_lines(spark, path).select(full_path, lit(kind), "line")
    return lines.toDF("file_name", "kind", "entry")
