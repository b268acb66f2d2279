import json
from dataclasses import replace

import pytest

from tests.brute_force import segment_longest_match
from tests.odd_tables import WORDS_BY_TOPIC, WORDS
from topicloom import cli
from topicloom.cli import main
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.sparse import SparseModel
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.versions import read_current_table
from topicloom.sources.corpus_store import CorpusStore
from topicloom.sources.tables import ONLINE_MODEL, Tables
from topicloom.streaming.scoring import ArticleScores


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{tmp}`` to the test directories."""
    return lambda command: main(
        command.format(data=odd_dir, tmp=tmp_path).split(), spark
    )


@pytest.fixture
def corpus_folder(tmp_path):
    (tmp_path / "corpus").mkdir()
    for topic, words in WORDS_BY_TOPIC.items():
        (tmp_path / "corpus" / topic).write_text("".join(words * 2), "utf-8")
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "corpus" / "picture").write_bytes(b"\xff\xd8")
    (tmp_path / "words").write_text("\n".join(WORDS), "utf-8")
    return "--folder {tmp}/corpus --main-words {tmp}/words"


def test_analyze_reads_filtered_folder_mirror(
    spark, run, corpus_folder, tmp_path, capsys
):
    topic = min(WORDS_BY_TOPIC)
    run(
        f"sync-folder --folder {{tmp}}/corpus --include {topic} pict* --output {{tmp}}/mirror"
    )
    assert json.loads(capsys.readouterr().out) == {"added": 2}
    run("analyze --mirror {tmp}/mirror --main-words {tmp}/words --output {tmp}/out")
    (analyzed,) = read_current_table(spark, f"{tmp_path}/out/tokens").collect()
    assert (analyzed.path, analyzed.tokens) == (topic, list(WORDS_BY_TOPIC[topic]))


def test_train_online_prints_fit_metrics(run, corpus_folder, capsys):
    run(
        "train --optimizer ONLINE --iterations 2 --max-terms 9 --output {tmp}/out "
        + corpus_folder
    )
    metrics = json.loads(capsys.readouterr().out)
    assert metrics["corpus_size"] == 9 and metrics["log_perplexity"] > 0


def test_analyze_and_list_files(spark, run, corpus_folder, tmp_path):
    run(f"analyze {corpus_folder} --output {{tmp}}/out")
    run("list-files --folder {tmp}/corpus --output {tmp}/listing")
    assert read_current_table(spark, f"{tmp_path}/out/tokens").count() == 3
    assert read_current_table(spark, f"{tmp_path}/listing").count() == 4


def test_training_commands_start_from_saved_model(spark, run, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    token_args = "--tokens {data}/segmented_docs.parquet"
    save_model(tables.model(), f"{tmp_path}/em")
    save_model(tables.model(ONLINE_MODEL), f"{tmp_path}/online")
    run("refit --model {tmp}/em --iterations 2 --output {tmp}/a " + token_args)
    checkpoint_args = "--checkpoint-folder {tmp}/c " + token_args
    run("adapt --model {tmp}/em --iterations 11 --output {tmp}/b " + checkpoint_args)
    run("resume --checkpoint-folder {tmp}/c --output {tmp}/d")
    run("update --model {tmp}/online --output {tmp}/e " + token_args)
    iterations = [
        load_model(spark, f"{tmp_path}/{name}").iterations_run for name in "abcd"
    ]
    assert iterations == [2, 11, 10, 11]
    assert load_model(spark, f"{tmp_path}/e").notes["last_month"] == "2025-11-01"


def test_feed_jobs(spark, run, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    run("merge-feed --table {data}/articles.parquet --output {tmp}/store")
    run("merge-feed --table {data}/article_feed.parquet --output {tmp}/store")
    assert (
        CorpusStore(spark, f"{tmp_path}/store")
        .articles()
        .filter("doc_id IN (1, 2)")
        .count()
        == 1
    )

    model = save_model(tables.model(), f"{tmp_path}/model")
    job = ArticleScores(spark, f"{tmp_path}/scores", model, tables.analyzer)
    assert job.result().count() == 0
    tables.read("article_feed").write.parquet(f"{tmp_path}/inbox")
    run("stream scores --feed {tmp}/inbox --model {tmp}/model --output {tmp}/scores")
    puts_df = tables.read("article_feed").filter("op = 'put'")
    assert job.result().count() == puts_df.distinct().count()
    with pytest.raises(SystemExit, match="--model"):
        run("stream volume --feed {tmp}/inbox --output {tmp}/volume")


def test_flags_override_only_specified_analyzer_settings(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    training_analyzer = replace(tables.analyzer, by_context=True, use_stop_lists=True)
    model = replace(
        tables.model(), analyzer=training_analyzer.fitted_to(tables.texts())
    )
    (tmp_path / "more").write_text("新词", "utf-8")

    def resolve_analyzer_config(command):
        options = cli._build_parser().parse_args(
            f"{command} --model m --output o".split()
        )
        analyzer = cli._analyzer(spark, options, model)
        words = set(analyzer.lexicon.entries.select("kind", "word").collect())
        counts = set(analyzer.word_counts.collect())
        return {**vars(analyzer), "lexicon": words, "word_counts": counts}

    saved = resolve_analyzer_config("predict --table t")
    for command in ("predict --table t", "retrain --table t", "stream scores --feed f"):
        assert (
            resolve_analyzer_config(f"{command} --use-stop-lists --by-context") == saved
        )
    assert (
        resolve_analyzer_config(
            f"predict --table t --word-lists {odd_dir}/word_lists.parquet"
        )
        == saved
    )
    overridden = resolve_analyzer_config(
        "predict --table t --no-use-stop-lists --count-repeats"
    )
    assert overridden == {**saved, "use_stop_lists": False, "distinct": False}
    extended = resolve_analyzer_config(
        f"predict --table t --user-words {tmp_path}/more"
    )
    non_user_entries = {entry for entry in saved["lexicon"] if entry.kind != "user"}
    assert extended["lexicon"] == non_user_entries | {("user", "新词")}
    assert extended["word_counts"] - saved["word_counts"] == {("新词", 0)}


def test_train_reads_listed_files_with_charset_fallback(
    spark, run, corpus_folder, tmp_path
):
    first, second, _ = WORDS_BY_TOPIC
    (tmp_path / "corpus" / first).write_text("".join(WORDS_BY_TOPIC[first]), "gb18030")
    create_local_dataframe(spark, [[first], [second]], "path string").write.parquet(
        f"{tmp_path}/listing"
    )
    options = (
        "--charsets UTF-8 GB18030 --listing {tmp}/listing --drop-top 0 --iterations 1"
    )
    run(f"train {corpus_folder} {options} --output {{tmp}}/out")
    terms = {row.term for row in load_model(spark, f"{tmp_path}/out").terms.collect()}
    assert terms == set(
        segment_longest_match(
            " ".join(WORDS_BY_TOPIC[first] + WORDS_BY_TOPIC[second]), WORDS
        )
    )
    assert read_current_table(spark, f"{tmp_path}/out/quarantine").isEmpty()


def test_model_export_import_compare_and_search(spark, run, odd_dir, tmp_path, capsys):
    model = save_model(Tables(spark, odd_dir).model(), f"{tmp_path}/a")
    (tmp_path / "words").write_text("\n".join(model.words.to_pylist()) + "\n", "utf-8")
    token_args = "--tokens {data}/segmented_docs.parquet"
    run("export-model --model {tmp}/a --output {tmp}/spark")
    run("import-model --model {tmp}/spark --vocabulary {tmp}/words --output {tmp}/b")
    run("compare --models {tmp}/a {tmp}/b --output {tmp}/compared " + token_args)
    first, second = json.loads(capsys.readouterr().out)
    assert first["log_likelihood"] == pytest.approx(second["log_likelihood"])

    mixture = [(7, [1.0] + [0.0] * (model.settings.k - 1))]
    requests_df = create_local_dataframe(
        spark, mixture, "request_id int, weights array<double>"
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    run("archive --model {tmp}/b --output {tmp}/archive " + token_args)
    run(
        "search --archive {tmp}/archive --mixtures {tmp}/requests --count 2 --output {tmp}/found"
    )
    results = read_current_table(spark, f"{tmp_path}/found").collect()
    assert sorted(row[:2] for row in results) == [(7, 1), (7, 2)]


def test_catalogue_tag_and_learn_segmenter(spark, run, corpus_folder, tmp_path):
    token_args = "--tokens {data}/segmented_docs.parquet"
    run("catalogue --topics 7 --iterations 1 --output {tmp}/a " + token_args)
    assert SparseModel.load(spark, f"{tmp_path}/a").settings.k == 7
    run("tag --model {tmp}/a --output {tmp}/new " + token_args)
    training_tags_df, predicted_tags_df = (
        spark.read.parquet(f"{tmp_path}/{name}/v*/tags")
        .select("doc_id", "topic")
        .dropna()
        for name in ("a/catalogue", "new/tags")
    )
    assert (
        sorted(predicted_tags_df.collect()) == sorted(training_tags_df.collect()) != []
    )
    run("learn-segmenter --output {tmp}/b " + token_args)
    run(
        "train --folder {tmp}/corpus --segmenter {tmp}/b --iterations 1 --output {tmp}/c"
    )
    model = load_model(spark, f"{tmp_path}/c")
    assert model.analyzer.segmenter
    assert set(model.words.to_pylist()) <= set(
        segment_longest_match(" ".join(WORDS), WORDS)
    )
