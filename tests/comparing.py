"""Helpers for comparing results against DuckDB queries and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from topicloom.runtime.files import FileSystem
from topicloom.runtime.storage import get_shared_folder
from topicloom.sources.tables import SCHEMAS


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_tables(df.toArrow(), run_duckdb_query(sql, data_dir))


def assert_same_tables(actual, expected):
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert got.keys() == wanted.keys()
        assert all(_is_close(got[name], wanted[name]) for name in wanted), (got, wanted)


def get_shuffled_columns(df):
    """Return the names of all columns that pass through an exchange in the physical plan."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        columns = (
            set(node.schema().fieldNames()) if "Exchange" in node.nodeName() else set()
        )
        children = node.children()
        return columns.union(
            *(visit(children.apply(i)) for i in range(children.size()))
        )

    return visit(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df):
    """Return the number of rows output by Parquet scans when the DataFrame was collected."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )

    return visit(df._jdf.queryExecution().executedPlan())


def _row_sort_key(row):
    return [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted


def list_scratch_tables(spark):
    """Return the entry names in the session's shared directory, excluding Spark checkpoints."""
    folder = get_shared_folder(spark)
    return {
        name
        for name in FileSystem(spark, folder).names(folder)
        if not name.startswith("rdd-")
    }
