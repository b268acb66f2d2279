from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import list_scratch_tables
from topicloom.runtime.storage import (
    materialize_partitioned,
    materialize_columns,
    scratch_path,
    scratch_scope,
)
from topicloom.streaming.feed import FeedJob


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_df = materialize_columns(spark.range(3))
    result_path = scratch_path(spark, "result")
    tables_before = list_scratch_tables(spark)
    with scratch_scope(spark):
        outer_df = materialize_partitioned(
            existing_df.selectExpr("id", "id % 2 AS part"), "part"
        )
        with scratch_scope(spark):
            materialize_columns(outer_df).write.parquet(result_path)
        assert (
            len(list_scratch_tables(spark) - tables_before) == 2
            and outer_df.count() == 3
        )
    assert list_scratch_tables(spark) - tables_before == {result_path.rsplit("/", 1)[1]}
    assert existing_df.count() == spark.read.parquet(result_path).count() == 3


def test_scratch_scope_cleans_up_on_error_and_keeps_other_threads_tables(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(KeyError), scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        materialize_columns(spark.range(1))
        other_thread_df = pool.submit(materialize_columns, spark.range(2)).result()
        raise KeyError
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and other_thread_df.count() == 2
    )


def test_stream_cleans_up_micro_batch_scratch_tables(spark, tmp_path):
    batch_sizes = []

    class RowCountJob(FeedJob):
        def last_batch(self):
            return len(batch_sizes) - 1

        def apply(self, batch, batch_id):
            batch_sizes.append(batch.count())

        def result(self):
            return batch_sizes

    spark.range(6, numPartitions=2).write.parquet(f"{tmp_path}/feed")
    tables_before = list_scratch_tables(spark)
    reader = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
    RowCountJob(f"{tmp_path}/job").start(
        reader.parquet(f"{tmp_path}/feed")
    ).awaitTermination()
    assert batch_sizes == [3, 3] and list_scratch_tables(spark) == tables_before
