"""Read and write dense count matrices as text: one line of space-separated counts per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    mode,
    octet_length,
    repeat,
    replace,
    rtrim,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from topicloom.functions.arrays import bind_once
from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.ordering import add_global_row_number, add_exclusive_prefix_sum
from topicloom.operators.vocabulary import vectorize
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder, publish_table
from topicloom.sources.text_files import read_ordered_lines, write_ordered_lines

OK = "ok"
BLANK = "blank"
BAD_CELL = "bad_cell"
BAD_WIDTH = "bad_width"

# Possessive quantifiers keep matching iterative, regardless of the number of cells in a line.
_CELL_PATTERN = r"[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?: {_CELL_PATTERN})*+\z"
_POSSIBLE_OVERFLOW_PATTERN = r"[eE]|[0-9]{309}"


def validate_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Add a ``status`` column with the first validation error of each ``line``, or ``ok``.

    ``blank`` means the line is empty or all spaces. ``bad_cell`` means a cell is not an unsigned
    decimal number that fits in a double. ``bad_width`` means the cell count differs from ``width``,
    which defaults to the most common count among well-formed lines (the smallest on a tie).
    The parse results are materialized so that each line is checked only once.
    """
    parsed = materialize(_with_parse_status(lines))
    if width is None:
        well_formed = parsed.filter("status IS NULL")
        width = well_formed.agg(mode("_cells", deterministic=True)).first()[0]
    status = coalesce("status", when(col("_cells") != width, BAD_WIDTH), lit(OK))
    return parsed.withColumn("status", status).drop("_cells")


def matrix_size(lines: DataFrame) -> DataFrame:
    """Return one row with ``n_docs``, ``n_entries`` and ``n_nonzero`` for the valid lines.

    Aggregates by width and keeps the most common one, in a single pass without materializing.
    """
    nonzero = F.sum(size(array_remove(parse_line_counts(), 0.0))).alias("nonzero")
    well_formed = _with_parse_status(lines.select("line")).filter("status IS NULL")
    width_stats = well_formed.groupBy("_cells").agg(F.count("*").alias("n"), nonzero)
    return (
        width_stats.orderBy(desc("n"), "_cells")
        .limit(1)
        .selectExpr(
            "coalesce(sum(n), 0) AS n_docs",
            "coalesce(sum(n * _cells), 0) AS n_entries",
            "coalesce(sum(nonzero), 0) AS n_nonzero",
        )
    )


def parse_line_counts() -> Column:
    """Parse the ``line`` column into an array of doubles, with null for non-numeric cells."""
    return split(rtrim("line"), " ").try_cast("array<double>")


def scan_count_matrix(
    lines: DataFrame, quarantine: str | None = None, width: int | None = None
) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows into ``status``, ``doc_id`` and ``counts``.

    Valid lines are numbered from 0 by file name and line number. Invalid lines get a null id and
    counts. If ``quarantine`` is set, they are also published there with their text and error reason.
    """
    validated = validate_lines(lines, width)
    is_ok = col("status") == OK
    if quarantine:
        publish_table(
            validated.filter(~is_ok).withColumnRenamed("status", "reason"), quarantine
        )
    # Encode each block of 64 lines as a bitmask of its valid lines, so only the masks are sorted.
    block_lines = validated.withColumn("stretch", shiftright("line_no", 6))
    block_key = ["file_name", "stretch"]
    mask = expr("bit_or(1L << (line_no & 63))")
    masks = block_lines.filter(is_ok).groupBy(*block_key).agg(mask.alias("good"))
    offsets = materialize(
        add_exclusive_prefix_sum(masks, block_key, bit_count("good"), "first_id")
    )
    doc_id = expr("first_id + bit_count(good & ~(-1L << (line_no & 63)))")
    return block_lines.join(broadcast_if_small(offsets), block_key, "left").select(
        "file_name",
        "line_no",
        "status",
        when(is_ok, doc_id).alias("doc_id"),
        when(is_ok, parse_line_counts()).alias("counts"),
    )


def export_count_matrix(documents: DataFrame, vocabulary: DataFrame, path: str) -> str:
    """Publish the document-term count matrix, ordered by ascending ``doc_id``.

    Returns the path of the ``matrix`` text directory. The lookup tables ``lines`` (line number to
    document) and ``columns`` (column index to term) are written alongside it.
    """
    vectors = vectorize(documents.select("doc_id", "tokens"), vocabulary, binary=False)
    numbered = add_global_row_number(vectors, ["doc_id"], "line_no", start=1)
    lines = numbered.select(
        "line_no", _format_dense_line(vocabulary.count()).alias("line")
    )
    with VersionedFolder(documents.sparkSession, path).publish() as version:
        write_ordered_lines(lines, f"{version.path}/matrix")
        version.write_table(numbered.select("line_no", "doc_id"), "lines")
        version.write_table(
            vocabulary.selectExpr("term_id AS column_index", "term"), "columns"
        )
    return f"{version.path}/matrix"


def read_exported_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest matrix exported to ``path`` as ``(doc_id, line_no, line)`` rows."""
    version = VersionedFolder(spark, path).current()
    lines = read_ordered_lines(spark, f"{version.path}/matrix")
    return (
        version.table("lines")
        .join(lines, "line_no")
        .select("doc_id", "line_no", "line")
    )


def _with_parse_status(lines: DataFrame) -> DataFrame:
    """Add the cell count as ``_cells`` and any parse error as ``status``. Width is not checked."""
    trimmed = rtrim("line")
    overflows = when(
        trimmed.rlike(_POSSIBLE_OVERFLOW_PATTERN),
        array_max(parse_line_counts()) == float("inf"),
    )
    parse_error = (
        when(coalesce(trimmed, lit("")) == "", BLANK)
        .when(~trimmed.rlike(_LINE_PATTERN), BAD_CELL)
        .when(overflows, BAD_CELL)
    )
    num_spaces = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return lines.withColumns({"status": parse_error, "_cells": num_spaces + 1})


def _format_dense_line(width: int) -> Column:
    """Format a sparse vector as a dense line of ``width`` counts, filling the gaps with zeros."""

    def fill_zeros(prev_index: Column, next_index: Column) -> Column:
        return repeat(lit("0 "), next_index - coalesce(prev_index, lit(-1)) - 1)

    def format_line(vector: Column) -> Column:
        def format_entry(index: Column, i: Column) -> Column:
            count = vector.counts[i].cast("string")
            return concat(
                fill_zeros(get(vector.indices, i - 1), index), count, lit(" ")
            )

        trailing_zeros = fill_zeros(try_element_at(vector.indices, lit(-1)), lit(width))
        return rtrim(
            concat_ws("", transform(vector.indices, format_entry), trailing_zeros)
        )

    return bind_once(struct("indices", "counts"), format_line)
