"""Topic modelling jobs on Spark. Tables are Parquet; every path may be on shared storage."""

from __future__ import annotations

import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topicloom.lda import spark_layouts, spark_pipelines, training
from topicloom.lda.corpus import Corpus
from topicloom.lda.inference import fold_in, infer_mixtures
from topicloom.lda.marginal import Sampling
from topicloom.lda.model import TopicModel
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import EM, LdaSettings
from topicloom.lda.sparse import SparseSettings
from topicloom.operators.analysis import Analyzer
from topicloom.operators.learned_segmentation import LearnedSegmenter
from topicloom.operators.topic_search import TopicArchive
from topicloom.operators.vocabulary import TOP_TERMS_DROPPED
from topicloom.operators.word_sets import MAIN, MEASURE, STOP, USER, Lexicon
from topicloom.plans import prediction, training_jobs
from topicloom.plans.catalogue import catalogue_documents, tag_with_saved_catalogue
from topicloom.plans.model_comparison import compare_models
from topicloom.plans.model_updates import update_by_month
from topicloom.plans.retraining import retrain_keeping_numbers
from topicloom.plans.segmenter_training import train_segmenter
from topicloom.runtime.batches import spread
from topicloom.runtime.session import build_session
from topicloom.runtime.storage import scratch_scope
from topicloom.runtime.versions import publish_table
from topicloom.sources.charsets import import_corpus
from topicloom.sources.corpus_store import CorpusStore
from topicloom.sources.folders import Folder, corpus_manifest
from topicloom.sources.mirror import FolderMirror
from topicloom.sources.word_lists import read_vocabulary_file, read_word_files
from topicloom.streaming.feed import read_feed
from topicloom.streaming.scoring import ArticleScores, DailyTopicVolume
from topicloom.streaming.terms import LiveTermCounts, UnknownTermWatch
from topicloom.streaming.training import OnlineTraining

_WORD_LIST_KINDS = (MAIN, USER, MEASURE, STOP)
# Each flag's option of the analyzer, the value that it sets, and what that means.
_ANALYSIS_FLAGS = {
    "by_context": (
        "by_context",
        True,
        "settle overlapping words by likelihood, not by length",
    ),
    "use_stop_lists": (
        "use_stop_lists",
        True,
        "remove listed stop words besides the built-in",
    ),
    "keep_line_ends": (
        "mend_lines",
        False,
        "let a line end separate words, as Latin script needs",
    ),
    "count_repeats": (
        "distinct",
        False,
        "count every occurrence of a word, not one per document",
    ),
}
_MODEL_STREAMS = {
    "scores": ArticleScores,
    "volume": DailyTopicVolume,
    "training": OnlineTraining,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session()
    with scratch_scope(spark):
        options.run(spark, options)


def report(spark: SparkSession, options: Namespace) -> None:
    """train on texts, write the topic report, save the full model and score every text"""
    training_jobs.report_topics(spark, **_build_text_job_kwargs(spark, options))


def train(spark: SparkSession, options: Namespace) -> None:
    """train on texts and save a model for scoring"""
    _print_notes(
        training_jobs.train_from_texts(spark, **_build_text_job_kwargs(spark, options))
    )


def train_matrix(spark: SparkSession, options: Namespace) -> None:
    """train on a text matrix of counts and save the model"""
    model = training_jobs.train_from_matrix(
        spark,
        _read_input(spark, options),
        options.output,
        _build_settings(options),
        options.checkpoint_folder,
    )
    _print_notes(model)


def tag_matrix(spark: SparkSession, options: Namespace) -> None:
    """train online on a text matrix of counts and list each document's three heaviest topics"""
    lines = _read_input(spark, options)
    settings = _build_settings(options)
    training_jobs.tag_matrix_documents(
        spark,
        lines,
        options.output,
        settings,
        checkpoint_folder=options.checkpoint_folder,
    )


def predict(spark: SparkSession, options: Namespace) -> None:
    """score texts with a saved model, analysed as in its training, and list each topic's words"""
    model = load_model(spark, options.model)
    texts = _read_input(spark, options)
    analyzer = _analyzer(spark, options, model)
    prediction.predict_texts(model, texts, analyzer, options.output, options.sort)


def predict_matrix(spark: SparkSession, options: Namespace) -> None:
    """score the lines of a text matrix of counts with a saved matrix model"""
    lines = _read_input(spark, options)
    prediction.predict_matrix(spark, options.model, lines, options.output, options.sort)


def import_folder(spark: SparkSession, options: Namespace) -> None:
    """decode a folder of files in the named charsets into a table, in OUTPUT/corpus"""
    import_corpus(spark, _folder(spark, options), options.charsets, options.output)


def sync_folder(spark: SparkSession, options: Namespace) -> None:
    """bring the mirror at OUTPUT up to date with a folder, opening only files that have changed"""
    changes = FolderMirror(spark, options.output).sync(_folder(spark, options))
    print(json.dumps(dict(changes.groupBy("change").count().collect()), sort_keys=True))


def retrain(spark: SparkSession, options: Namespace) -> None:
    """train a saved model's successor on texts, keeping the meaning of its topic numbers"""
    model = load_model(spark, options.model)
    output = options.output
    analyzer = _analyzer(spark, options, model)
    corpus = training_jobs.text_corpus(
        spark, _read_input(spark, options), analyzer, output
    )
    retrain_keeping_numbers(
        model, corpus, output, options.iterations, options.checkpoint_folder
    )


def analyze(spark: SparkSession, options: Namespace) -> None:
    """turn texts into a table of model-ready tokens, in OUTPUT/tokens"""
    texts = _read_input(spark, options)
    analyzer = _analyzer(spark, options)
    if isinstance(texts, Folder):
        tokens, _ = training_jobs.analyze_folder(spark, texts, analyzer, options.output)
    else:
        tokens = analyzer.analyze(texts)
    publish_table(tokens, f"{options.output}/tokens")


def learn_segmenter(spark: SparkSession, options: Namespace) -> None:
    """learn word boundaries from dated token lists, and print how well the later ones come back"""
    documents = _read_token_lists(spark, options)
    lexicon = _read_lexicon(spark, options)
    _, accuracy = train_segmenter(
        documents, lexicon, options.held_out_from, options.output
    )
    print(json.dumps(accuracy._asdict()))


def import_model(spark: SparkSession, options: Namespace) -> None:
    """take over a model that Spark's own library saved, with a word per line or a vectorizer"""
    is_vectorizer = spark_pipelines.is_saved_stage(spark, options.vocabulary)
    read = spark_pipelines.read_vectorizer if is_vectorizer else read_vocabulary_file
    spark_layouts.migrate_spark_model(
        spark,
        options.model,
        read(spark, options.vocabulary),
        options.output,
        options.optimizer,
    )


def import_pipeline(spark: SparkSession, options: Namespace) -> None:
    """take over the vectorizer and the topic model of a pipeline that Spark's own library saved"""
    _print_notes(
        spark_pipelines.migrate_spark_pipeline(spark, options.pipeline, options.output)
    )


def export_pipeline(spark: SparkSession, options: Namespace) -> None:
    """write a saved model and its vocabulary as a pipeline that Spark's own library loads"""
    spark_pipelines.write_spark_pipeline(
        load_model(spark, options.model), options.output
    )


def score(spark: SparkSession, options: Namespace) -> None:
    """infer the topic mixtures of token lists, counting their words as the saved model's were"""
    model = load_model(spark, options.model)
    counting = spark_pipelines.Counting.of(model)
    vectors = counting.vectors(_read_token_lists(spark, options), model.vocabulary)
    publish_table(infer_mixtures(vectors, model), options.output)


def export_model(spark: SparkSession, options: Namespace) -> None:
    """write a saved model in a layout that Spark's own library loads"""
    model = load_model(spark, options.model)
    spark_layouts.write_spark_model(model, options.output, options.layout)


def compare(spark: SparkSession, options: Namespace) -> None:
    """print how likely each of several saved models, of either optimizer, finds token lists"""
    models = {path: load_model(spark, path) for path in options.models}
    sampling = Sampling(options.standard_error)
    documents = _read_token_lists(spark, options)
    totals = compare_models(models, documents, options.output, sampling).totals
    print(
        json.dumps(totals.orderBy(totals.log_likelihood.desc()).toArrow().to_pylist())
    )


def catalogue(spark: SparkSession, options: Namespace) -> None:
    """train a sparse model of hundreds of topics on token lists, and tag every document"""
    settings = SparseSettings(options.k, options.iterations, seed=options.seed)
    documents = _read_token_lists(spark, options)
    checkpoints = options.checkpoint_folder
    catalogue_documents(
        documents, options.output, settings, checkpoints, options.resume
    )


def tag(spark: SparkSession, options: Namespace) -> None:
    """tag new token lists with the saved sparse model of a catalogue"""
    tag_with_saved_catalogue(
        _read_token_lists(spark, options), options.model, options.output
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """store the topic weights of token lists under a saved model, for search"""
    model = load_model(spark, options.model)
    weigh = fold_in if model.settings.optimizer == EM else infer_mixtures
    TopicArchive.build(
        weigh(_read_token_lists(spark, options), model),
        model.settings.k,
        options.output,
    )


def search(spark: SparkSession, options: Namespace) -> None:
    """list an archive's strongest documents for each (request_id, weights) row of a table"""
    mixtures = spread(spark.read.parquet(options.mixtures))
    found = TopicArchive.load(spark, options.archive).search(mixtures, options.count)
    publish_table(found, options.output)


def refit(spark: SparkSession, options: Namespace) -> None:
    """train afresh on token lists, with a saved model's topic count, priors and optimizer"""
    corpus = Corpus.from_tokens(
        _read_token_lists(spark, options).select("doc_id", "tokens")
    )
    earlier = {"refit": load_model(spark, options.model).settings}
    models = training.refit(
        corpus, earlier, options.iterations, options.checkpoint_folder
    )
    save_model(models["refit"], options.output)


def adapt(spark: SparkSession, options: Namespace) -> None:
    """continue a saved em model's training on token lists"""
    model = load_model(spark, options.model)
    documents = _read_token_lists(spark, options)
    adapted = training.continue_training(
        model, documents, options.iterations, options.checkpoint_folder
    )
    save_model(adapted, options.output)


def resume(spark: SparkSession, options: Namespace) -> None:
    """finish a fit that stopped, from its checkpoint folder"""
    save_model(training.resume(spark, options.checkpoint_folder), options.output)


def update(spark: SparkSession, options: Namespace) -> None:
    """teach a saved online model each month of dated token lists that it has not seen"""
    update_by_month(
        load_model(spark, options.model),
        _read_token_lists(spark, options),
        options.output,
    )


def list_files(spark: SparkSession, options: Namespace) -> None:
    """list all files of a corpus folder as a table"""
    publish_table(corpus_manifest(spark, _folder(spark, options)), options.output)


def merge_feed(spark: SparkSession, options: Namespace) -> None:
    """merge a table of articles, or of their puts and deletes, into the corpus stored at OUTPUT"""
    store = CorpusStore(spark, options.output)
    load = spark.read.parquet(options.table)
    (store.apply_feed if "op" in load.columns else store.add_articles)(load)


def stream(spark: SparkSession, options: Namespace) -> None:
    """follow a folder in which article changes arrive; run it again to go on after a stop"""
    model = load_model(spark, options.model) if options.model else None
    folder = options.output
    analyzer = _analyzer(spark, options, model)
    if options.job == "terms":
        job = LiveTermCounts(spark, folder, analyzer)
    elif model is None:
        raise SystemExit(f"the job {options.job} needs --model")
    elif options.job == "unknown":
        job = UnknownTermWatch(spark, folder, model.vocabulary, analyzer)
    else:
        job = _MODEL_STREAMS[options.job](spark, folder, model, analyzer)
    job.start(read_feed(spark, options.feed), options.every).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="topicloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parts: str | Callable, **defaults: object
    ) -> ArgumentParser:
        """Each part is a required path option, or a function that adds a group of options."""
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for part in ("--output", *parts):
            if callable(part):
                part(sub)
            else:
                sub.add_argument(part, required=True)
        sub.set_defaults(run=run, **defaults)
        return sub

    text_training = (
        _input_options,
        _analysis_options,
        _model_options,
        _vocabulary_options,
    )
    command(
        report,
        *text_training,
        iterations=training_jobs.REPORT_SETTINGS.iterations,
        drop_top=0,
    )
    command(train, *text_training)
    command(train_matrix, _matrix_options, _model_options)
    tagging = training_jobs.TAGGING_SETTINGS
    command(
        tag_matrix,
        _matrix_options,
        _model_options,
        k=tagging.k,
        optimizer=tagging.optimizer,
    )
    command(predict, "--model", _input_options, _analysis_options, _sort_option)
    command(predict_matrix, "--model", _matrix_options, _sort_option)
    command(import_folder, "--folder", _folder_options)
    command(sync_folder, "--folder", _folder_options)
    command(retrain, "--model", _input_options, _analysis_options, _iteration_options)
    command(analyze, _input_options, _analysis_options)
    command(refit, "--model", "--tokens", _iteration_options)
    command(adapt, "--model", "--tokens", _iteration_options)
    command(resume, "--checkpoint-folder")
    command(update, "--model", "--tokens")
    command(list_files, "--folder", _folder_options)
    command(merge_feed, "--table")
    learning = command(learn_segmenter, "--tokens", _word_list_options)
    learning.add_argument("--held-out-from", type=date.fromisoformat, default=date.max)
    importing = command(import_model, "--model", "--vocabulary")
    importing.add_argument(
        "--optimizer", help="of a compact model; by default its priors tell"
    )
    layouts = [spark_layouts.COMPACT, spark_layouts.FULL]
    command(export_model, "--model").add_argument(
        "--layout", choices=layouts, default=layouts[0]
    )
    command(import_pipeline, "--pipeline")
    command(export_pipeline, "--model")
    command(score, "--model", "--tokens")
    comparing = command(compare, "--tokens")
    comparing.add_argument("--models", nargs="+", required=True)
    comparing.add_argument(
        "--standard-error", type=float, default=Sampling.standard_error
    )
    filing = command(catalogue, "--tokens", _iteration_options)
    filing.set_defaults(iterations=SparseSettings.iterations)
    filing.add_argument("--topics", dest="k", type=int, default=SparseSettings.k)
    filing.add_argument("--seed", type=int, default=SparseSettings.seed)
    filing.add_argument(
        "--resume", action="store_true", help="go on from the last checkpoint"
    )
    command(tag, "--model", "--tokens")
    command(archive, "--model", "--tokens")
    command(search, "--archive", "--mixtures").add_argument(
        "--count", type=int, default=20
    )
    streaming = command(stream, "--feed", _analysis_options)
    streaming.add_argument("job", choices=[*_MODEL_STREAMS, "terms", "unknown"])
    streaming.add_argument("--model", help="a saved model, for every job but terms")
    streaming.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    return parser


def _input_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="files at any depth")
    source.add_argument("--table", help="(doc_id, text)")
    source.add_argument("--mirror", help="the output of sync-folder")
    _folder_options(parser)


def _matrix_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="files at any depth")
    source.add_argument("--table", help="(file_name, line_no, line)")
    _folder_options(parser)


def _folder_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--charsets", nargs="+", default=Folder.charsets, help="tried in order"
    )
    parser.add_argument(
        "--listing", help="a table of the folder's files, by relative path"
    )
    parser.add_argument(
        "--include", nargs="+", default=(), help="patterns such as '*/2025-0?/**'"
    )


def _sort_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sort", action="store_true", help="put the heaviest topic first"
    )


def _word_list_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "word lists", "a saved model keeps those that are not named"
    )
    group.add_argument(
        "--word-lists", help="a (file_name, kind, entry) table, in place of files"
    )
    for kind in _WORD_LIST_KINDS:
        group.add_argument(
            f"--{kind}-words", dest=kind, nargs="+", default=[], metavar="FILE"
        )


def _analysis_options(parser: ArgumentParser) -> None:
    _word_list_options(parser)
    group = parser.add_argument_group(
        "text analysis", "each changes only itself in a saved model"
    )
    group.add_argument("--segmenter", help="cut with the output of learn-segmenter")
    for flag, (_, _, meaning) in _ANALYSIS_FLAGS.items():
        name = f"--{flag.replace('_', '-')}"
        group.add_argument(name, action=BooleanOptionalAction, help=meaning)


def _iteration_options(parser: ArgumentParser) -> None:
    parser.add_argument("--iterations", type=int, default=LdaSettings.iterations)
    parser.add_argument("--checkpoint-folder", help="keep checkpoints here, for resume")


def _model_options(parser: ArgumentParser) -> None:
    _iteration_options(parser)
    parser.add_argument(
        "--checkpoint-interval", type=int, default=LdaSettings.checkpoint_interval
    )
    parser.add_argument("--topics", dest="k", type=int, default=LdaSettings.k)
    parser.add_argument(
        "--optimizer", default=LdaSettings.optimizer, help="em or online"
    )
    parser.add_argument("--alpha", type=float, nargs="+", default=LdaSettings.alpha)
    parser.add_argument(
        "--learn-alpha", action="store_true", help="one per topic; online only"
    )
    parser.add_argument("--beta", type=float, default=LdaSettings.beta)
    parser.add_argument("--seed", type=int, default=LdaSettings.seed)


def _vocabulary_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drop-top", type=int, default=TOP_TERMS_DROPPED, help="commonest terms"
    )
    parser.add_argument("--max-terms", type=int, help="the default is all")


def _build_text_job_kwargs(
    spark: SparkSession, options: Namespace
) -> dict[str, object]:
    return {
        "texts": _read_input(spark, options),
        "analyzer": _analyzer(spark, options),
        "output": options.output,
        "settings": _build_settings(options),
        "drop_top": options.drop_top,
        "max_terms": options.max_terms,
        "checkpoint_folder": options.checkpoint_folder,
    }


def _read_input(spark: SparkSession, options: Namespace) -> DataFrame | Folder:
    if options.folder:
        return _folder(spark, options)
    if options.table:
        return spread(spark.read.parquet(options.table))
    decoded = FolderMirror(spark, options.mirror).files().filter("charset IS NOT NULL")
    return spread(decoded.select("doc_id", "path", "charset", "text"))


def _folder(spark: SparkSession, options: Namespace) -> Folder:
    listing = spark.read.parquet(options.listing) if options.listing else None
    return Folder(options.folder, options.charsets, listing, options.include)


def _read_token_lists(spark: SparkSession, options: Namespace) -> DataFrame:
    return spread(spark.read.parquet(options.tokens), "doc_id")


def _analyzer(
    spark: SparkSession, options: Namespace, model: TopicModel | None = None
) -> Analyzer:
    """A model's saved analysis, or the default one, with just the named options changed."""
    if model and model.analyzer:
        analyzer = model.analyzer
        if kinds := [
            kind
            for kind in _WORD_LIST_KINDS
            if options.word_lists or getattr(options, kind)
        ]:
            analyzer = analyzer.with_word_lists(_read_lexicon(spark, options), kinds)
    else:
        analyzer = Analyzer(_read_lexicon(spark, options))
    changes = {
        name: getattr(options, flag) == value
        for flag, (name, value, _) in _ANALYSIS_FLAGS.items()
        if getattr(options, flag) is not None
    }
    if options.segmenter:
        changes["segmenter"] = LearnedSegmenter.load(spark, options.segmenter)
    return replace(analyzer, **changes)


def _read_lexicon(spark: SparkSession, options: Namespace) -> Lexicon:
    if options.word_lists:
        return Lexicon(spark.read.parquet(options.word_lists))
    return read_word_files(
        spark, {kind: getattr(options, kind) for kind in _WORD_LIST_KINDS}
    )


def _build_settings(options: Namespace) -> LdaSettings:
    return LdaSettings(*(getattr(options, field.name) for field in fields(LdaSettings)))


def _print_notes(model: TopicModel) -> None:
    print(json.dumps(dict(model.notes)))
