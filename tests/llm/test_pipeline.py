import hashlib

import corpus_pipeline
from tests.comparing import list_scratch_tables
from tests.llm.samples import (
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
)


def run_pipeline_stages(spark, docs_df, data_dir, scratch_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs_df = spark.read.parquet(f"{scratch_dir}/{name}")
        yield docs_df.collect()


def test_each_stage_drops_only_expected_rows(spark, corpus_dir, tmp_path):
    tables_before = list_scratch_tables(spark)
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert [
        name.split("-")[0] for name in list_scratch_tables(spark) - tables_before
    ] == ["pipeline"]
    labels = read_parquet_rows(corpus_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = {
        doc_id
        for doc_id, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic
    }
    assert len(clean_ids & output_ids) > 0.75 * len(clean_ids)
    assert len({row[0] for row in labels} - clean_ids & output_ids) < 0.1 * (
        len(labels) - len(clean_ids)
    )

    texts = dict(read_parquet_rows(corpus_dir, "documents", "doc_id", "text"))
    clean_texts = [
        texts[doc_id]
        for doc_id in sorted(clean_ids & output_ids)
        if len(texts[doc_id]) > 1_000
    ]
    (passage,) = read_parquet_rows(corpus_dir, "benchmark", "text")[0]
    valid_rows = [
        (1, clean_texts[0]),
        (1, clean_texts[1]),
        (None, clean_texts[2]),
        (2, "\n".join(clean_texts[6:])),
    ]
    # Synthetic rows in stage order: toxic text, corrupted text, duplicates and benchmark leakage.
    dropped_by_stage = [
        [
            (
                1,
                clean_texts[3]
                + " You stupid, worthless idiot." * (len(clean_texts[3]) // 400),
            )
        ],
        [(10, clean_texts[4].replace(" ", "$$$ ")), (11, None), (None, "")],
        [
            (1, clean_texts[0]),
            (12, clean_texts[1]),
            (None, clean_texts[1].replace(" ", "  ", 1)),
        ],
        [(2, f"{clean_texts[5]}\n{passage}")],
    ]
    docs_df = make_df_with_conflicting_columns(spark, sum(dropped_by_stage, valid_rows))
    *filter_outputs, encoded_rows = run_pipeline_stages(
        spark, docs_df, corpus_dir, tmp_path
    )
    for n_stages_run, actual in enumerate(filter_outputs, 1):
        assert_same_rows(
            actual,
            make_df_with_conflicting_columns(
                spark, sum(dropped_by_stage[n_stages_run:], valid_rows)
            ).collect(),
        )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in valid_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in encoded_rows], digests
    )


def test_all_stages_handle_empty_input(spark, sample_dir, tmp_path):
    assert (
        list(run_pipeline_stages(spark, table(spark, []), sample_dir, tmp_path))
        == [[]] * 5
    )
