import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, Tokenizer

from tests.building import collect_column, collect_term_masses
from topicloom.cli import main
from topicloom.lda.persistence import load_model
from topicloom.lda.settings import EM, ONLINE
from topicloom.lda.spark_ml import from_ml_vectors
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.versions import read_current_table

TEXTS = ["a a a b", "a b b 数据 x", "c c d d d", "b c d 数据 数据", "y"]
MASS = [[9.0, 0.5], [0.25, 7.0], [2.0, 3.0]]


@pytest.fixture(scope="module", params=[EM, ONLINE])
def saved(spark, tmp_path_factory, request):
    """Fit and save a nested Spark ML pipeline; return the model, scored texts and save path."""
    folder = tmp_path_factory.mktemp("pipelines") / request.param
    texts = create_local_dataframe(
        spark, enumerate(TEXTS), "doc_id bigint, text string"
    )
    tokenizer = Tokenizer(inputCol="text", outputCol="tokens")
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="bag", minDF=2)
    lda = LDA(
        featuresCol="bag",
        k=2,
        maxIter=2,
        optimizer=request.param,
        docConcentration=[1.5],
    )
    pipeline_model = Pipeline(
        stages=[Pipeline(stages=[tokenizer, vectorizer]), lda.setSeed(0)]
    ).fit(texts)
    pipeline_model.save(str(folder))
    return pipeline_model, pipeline_model.transform(texts), folder


def test_import_pipeline_preserves_vocabulary_masses_priors_and_scores(
    spark, saved, tmp_path
):
    pipeline_model, scored_df, folder = saved
    lda_model = pipeline_model.stages[1]
    tokens_path = f"{tmp_path}/tokens"
    scores_path = f"{tmp_path}/scores"
    main(
        ["import-pipeline", "--pipeline", str(folder), "--output", str(tmp_path)], spark
    )
    model = load_model(spark, str(tmp_path))
    vocabulary, masses = collect_term_masses(model)
    assert list(vocabulary) == pipeline_model.stages[0].stages[1].vocabulary
    np.testing.assert_array_equal(masses, lda_model.topicsMatrix().toArray())
    assert model.settings.alpha == tuple(lda_model.estimatedDocConcentration())
    assert model.settings.optimizer == folder.name
    assert (model.documents is not None) == lda_model.isDistributed()
    scored_df.select("doc_id", "tokens").write.parquet(tokens_path)
    main(
        [
            "score",
            "--model",
            str(tmp_path),
            "--tokens",
            tokens_path,
            "--output",
            scores_path,
        ],
        spark,
    )
    actual = collect_column(read_current_table(spark, scores_path), "weights")
    np.testing.assert_allclose(
        actual, collect_column(scored_df, "topicDistribution"), atol=2e-3
    )


@pytest.mark.parametrize("saved", [EM], indirect=True)
def test_import_model_uses_saved_vectorizer_vocabulary(spark, saved, tmp_path):
    vectorizer = saved[0].stages[0].stages[1]
    lda_model = saved[0].stages[1]
    vectorizer.save(f"{tmp_path}/words")
    lda_model.save(f"{tmp_path}/topics")
    source_args = ["--model", f"{tmp_path}/topics", "--vocabulary", f"{tmp_path}/words"]
    main(["import-model", *source_args, "--output", f"{tmp_path}/out"], spark)
    assert (
        list(collect_term_masses(load_model(spark, f"{tmp_path}/out"))[0])
        == vectorizer.vocabulary
    )
