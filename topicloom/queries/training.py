"""Queries that train, update, compare and apply new models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, lit

from topicloom.functions.tokens import drop_stop_words
from topicloom.lda import training
from topicloom.lda.corpus import Corpus
from topicloom.lda.grouped import save_group_models, train_per_group
from topicloom.lda.inference import fold_in
from topicloom.lda.model import TopicModel
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import ONLINE, LdaSettings
from topicloom.operators.analysis import Analyzer
from topicloom.operators.joins import union_named
from topicloom.operators.ordering import add_global_row_number
from topicloom.operators.segmentation import segment
from topicloom.operators.topics import explode_ranked_topics, top_terms
from topicloom.plans import classification, model_selection, prediction, training_jobs
from topicloom.plans.catalogue import catalogue_documents, tag_with_saved_catalogue
from topicloom.plans.lineage import quarterly_lineage
from topicloom.plans.model_selection import split_by_date
from topicloom.plans.model_updates import update_by_month
from topicloom.plans.retraining import retrain_keeping_numbers
from topicloom.runtime.batches import create_local_dataframe, spread
from topicloom.runtime.storage import materialize, scratch_path
from topicloom.runtime.versions import read_current_table
from topicloom.sources.corpus_store import PUT, CorpusStore
from topicloom.sources.tables import ONLINE_MODEL, Tables

# Evaluation queries exclude documents dated on or after this day from training.
HELD_OUT_FROM = date(2025, 10, 1)


def corpus_to_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw articles and return topic mixtures from the reloaded model."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "topic-report")
    mixtures = training_jobs.report_topics(
        spark, tables.texts(), tables.analyzer, output_dir
    )
    return mixtures.selectExpr(
        "doc_id", "n_known AS n_terms", "posexplode(weights) AS (topic, weight)"
    ).select("doc_id", "topic", "n_terms", "weight")


def latin_corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to Latin-script documents without a dictionary; return their top ten terms."""
    segmented = segment(spread(Tables(spark, data_dir).read("documents"), "doc_id"))
    documents = materialize(
        segmented.withColumn("tokens", drop_stop_words(array_distinct("tokens")))
    )
    (model,) = training.train_together(
        Corpus.from_tokens(documents, drop_top=0), [LdaSettings()]
    )
    ranked_terms = top_terms(model.terms, 10)
    return ranked_terms.select(
        "topic", "rank", "term", "n", "mass", "topic_mass", "weight"
    )


def train_from_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a default model to the count matrix; return per-column masses and training likelihood."""
    lines = Tables(spark, data_dir).matrix_lines()
    output_dir = scratch_path(spark, "matrix-model")
    model = training_jobs.train_from_matrix(spark, lines, output_dir)
    return model.cells().select(
        col("term_id").alias("column_index"),
        "topic",
        col("n").alias("column_total"),
        "mass",
        lit(model.notes["corpus_size"]).cast("long").alias("corpus_size"),
        *(
            lit(model.notes[name]).alias(name)
            for name in ("avg_log_likelihood", "log_prior")
        ),
    )


def count_matrix_online_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics to the count matrix with online LDA and return each document's top three."""
    lines = Tables(spark, data_dir).matrix_lines()
    output_dir = scratch_path(spark, "matrix-topics")
    tagged = training_jobs.tag_matrix_documents(spark, lines, output_dir)
    return explode_ranked_topics(
        tagged, col("topics"), "doc_id", "file_name", "line_no"
    )


def train_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with expectation-maximization and default settings; return the topic-term matrix."""
    return _train_topic_matrix(spark, data_dir, LdaSettings())


def train_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online LDA on mini-batches of 5% of the corpus and return the topic-term matrix."""
    return _train_topic_matrix(spark, data_dir, LdaSettings(optimizer=ONLINE))


def refit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model with each saved model's topic count, priors and optimizer."""
    models = training.refit(
        _load_corpus(spark, data_dir), Tables(spark, data_dir).model_settings
    )
    cells = union_named(
        {name: model.cells() for name, model in models.items()}, "model_name"
    )
    return cells.select(
        "model_name", "term", "topic", "optimizer", "alpha", "beta", "n", "mass"
    )


def learn_priors_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn alpha with online LDA on the training split, then refit on the full corpus."""
    documents = Tables(spark, data_dir).token_lists("published_at")
    train_docs = split_by_date(documents, HELD_OUT_FROM)[0]
    output_dir = scratch_path(spark, "model")
    settings = LdaSettings(optimizer=ONLINE, learn_alpha=True)
    save_model(training.train(Corpus.from_tokens(train_docs), settings), output_dir)
    models = {"learned": load_model(spark, output_dir)}
    models |= training.refit(
        _load_corpus(spark, data_dir), {"refit": models["learned"].settings}
    )
    cells = union_named(
        {stage: model.cells() for stage, model in models.items()}, "stage"
    )
    return cells.select("stage", "term", "topic", "n", "mass", "alpha", "beta")


def fine_topic_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 500-topic catalogue and return each term's sparse topic masses."""
    documents = _load_without_stop_words(spark, data_dir)
    catalogue = catalogue_documents(documents, scratch_path(spark, "catalogue"))
    return catalogue.model.terms.select("term", "n", "topics", "masses")


def tag_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag this year's documents using a saved 500-topic catalogue trained on the previous year."""
    output_dir = scratch_path(spark, "catalogue")
    catalogue_documents(_load_back_issues(spark, data_dir), output_dir)
    return tag_with_saved_catalogue(
        Tables(spark, data_dir).token_lists(), output_dir, output_dir
    )


def retrain_keeping_topic_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the articles and retrain the current model, preserving topic IDs."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "retrained-model")
    store = CorpusStore(spark, f"{output_dir}/corpus")
    store.add_articles(tables.read("articles"))
    store.apply_feed(tables.read("article_feed"))
    corpus = training_jobs.text_corpus(
        spark, store.articles(), tables.analyzer, output_dir
    )
    model = retrain_keeping_numbers(tables.model(), corpus, output_dir)
    similarity = lit(model.notes["similarity"])[col("topic")].alias("similarity")
    return model.cells().select("term", "topic", "n", "mass", similarity)


def predict_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first half of the matrix files; return column masses and each line's mixture."""
    lines = Tables(spark, data_dir).matrix_lines()
    output_dir = scratch_path(spark, "matrix-scores")
    files = add_global_row_number(
        lines.select("file_name").distinct(), ["file_name"], "number"
    )
    last_train_file = (
        files.filter(2 * col("number") < files.count())
        .agg(F.max("file_name"))
        .first()[0]
    )
    training_jobs.train_from_matrix(
        spark, lines.filter(col("file_name") <= last_train_file), output_dir
    )
    mixtures = prediction.predict_matrix(spark, output_dir, lines, output_dir).mixtures
    column_masses = load_model(spark, output_dir).terms.selectExpr(
        "'column' AS kind",
        "string(NULL) AS file_name",
        "bigint(term_id) AS position",
        "string(NULL) AS status",
        "mass AS amounts",
    )
    scored = mixtures.selectExpr(
        "'line'", "file_name", "line_no", "'ok'", "topics.weight"
    )
    rejected = read_current_table(spark, f"{output_dir}/quarantine")
    return column_masses.union(scored).union(
        rejected.selectExpr("'line'", "file_name", "line_no", "reason", "NULL")
    )


def predict_with_saved_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with contextual segmentation; score articles and put events from saved artifacts only."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "analysed-model")
    analyzer = Analyzer(tables.lexicon, by_context=True, use_stop_lists=True)
    articles = tables.texts()
    settings = training_jobs.REPORT_SETTINGS
    training_jobs.train_from_texts(
        spark, articles, analyzer, output_dir, settings, drop_top=0
    )
    put_events = (
        tables.read("article_feed")
        .filter(col("op") == PUT)
        .dropDuplicates(["event_id"])
    )
    texts = articles.selectExpr("'train' AS role", "doc_id AS id", "text").union(
        put_events.selectExpr("'new'", "event_id", "text")
    )
    scored = prediction.predict_with_saved_analysis(
        output_dir, texts, output_dir, key=["role", "id"], keep_words=True
    )
    return scored.mixtures.selectExpr(
        "role", "id", "words AS tokens", "n_known", "topics.weight AS weights"
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the current model for 20 iterations, stopping after 13 and resuming from checkpoint."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "resumed-model")
    checkpoint_dir = f"{output_dir}/checkpoints"
    training.continue_training(
        tables.model(), tables.token_lists(), 20, checkpoint_dir, stop_after=13
    )
    return _topic_term_masses(
        save_model(training.resume(spark, checkpoint_dir), output_dir)
    )


def em_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the current model on the corpus until convergence and return the learning curve."""
    tables = Tables(spark, data_dir)
    model, curve = training.train_until_converged(tables.model(), tables.token_lists())
    save_model(model, scratch_path(spark, "converged-model"))
    schema = "iteration int, log_likelihood double, relative_change double, converged boolean"
    return create_local_dataframe(spark, curve, schema)


def update_online_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the online model one month at a time and return its topic-term matrix."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "updated-model")
    documents = tables.token_lists("published_at")
    return _topic_term_masses(
        update_by_month(tables.model(ONLINE_MODEL), documents, output_dir)
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out perplexity for 5, 10 and 20 topics and save the best model."""
    trials = _run_trials(
        spark, data_dir, [LdaSettings(k, iterations=50) for k in (5, 10, 20)]
    )
    return create_local_dataframe(
        spark,
        [(settings.k, *results) for settings, *results in trials],
        "k int, vocabulary_size int, n_scored bigint, baseline double, perplexity double,"
        " is_best boolean",
    )


def tune_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out perplexity for default and sparser priors and save the best model."""
    candidates = [
        LdaSettings(iterations=50, alpha=alpha, beta=beta)
        for alpha in (1.5, 6.0)
        for beta in (1.01, 1.1)
    ]
    trials = enumerate(_run_trials(spark, data_dir, candidates), start=1)
    return create_local_dataframe(
        spark,
        [
            (trial_no, settings.alpha[0], settings.beta, *results)
            for trial_no, (settings, _, *results) in trials
        ],
        "trial int, alpha double, beta double, n_scored bigint, baseline double,"
        " perplexity double, is_best boolean",
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's stability across training runs with different random seeds."""
    return model_selection.topic_stability(
        _load_corpus(spark, data_dir), LdaSettings(iterations=50)
    )


def topics_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a five-topic model per source and return each topic's top ten terms."""
    settings = LdaSettings(k=5)
    output_dir = scratch_path(spark, "source-models")
    fitted = train_per_group(
        _load_without_stop_words(spark, data_dir, "source"), "source", settings
    )
    terms = save_group_models(fitted, "source", settings, output_dir)
    source_sizes = terms.groupBy(col("source").alias("sized")).agg(
        F.sum("n").alias("n_entries")
    )
    ranked_terms = top_terms(terms, 10, ["source"]).join(
        source_sizes, expr("source <=> sized")
    )
    return ranked_terms.select(
        "source", "topic", "rank", "term", "n", "mass", "topic_mass", "n_entries"
    )


def topic_lineage_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which topics emerge, continue, split, merge or disappear each quarter."""
    documents = _load_without_stop_words(spark, data_dir, "published_at")
    return quarterly_lineage(documents, scratch_path(spark, "quarter-models"))


def back_issue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track last year's topic lineage, using the best of three training runs per quarter."""
    back_issues = _load_back_issues(spark, data_dir)
    return quarterly_lineage(
        back_issues, scratch_path(spark, "quarter-models"), starts=3
    )


def classify_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's section from its topic weights under the current model."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "section-classifier")
    mixtures = fold_in(
        tables.analyzed_articles("modified_at", "section"), tables.model()
    )
    return classification.classify_sections(mixtures, HELD_OUT_FROM, output_dir)


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.from_tokens(Tables(spark, data_dir).token_lists())


def _train_topic_matrix(
    spark: SparkSession, data_dir: str, settings: LdaSettings
) -> DataFrame:
    """Train a model, save it with its fit metrics and return its topic-term matrix."""
    model = training.train(_load_corpus(spark, data_dir), settings)
    saved_model = save_model(model, scratch_path(spark, "model"))
    return saved_model.cells().select("term_id", "term", "n", "topic", "mass", "weight")


def _load_without_stop_words(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    documents = Tables(spark, data_dir).token_lists(*columns)
    return documents.withColumn("tokens", drop_stop_words(col("tokens")))


def _load_back_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    back_issues = spread(Tables(spark, data_dir).read("back_issues"), "doc_id")
    return back_issues.withColumn("tokens", drop_stop_words(col("tokens")))


def _topic_term_masses(model: TopicModel) -> DataFrame:
    return model.cells().selectExpr("term_id AS term_index", "term", "topic", "mass")


def _run_trials(
    spark: SparkSession, data_dir: str, candidates: list[LdaSettings]
) -> list[model_selection.Trial]:
    documents = Tables(spark, data_dir).token_lists("published_at")
    output_dir = scratch_path(spark, "best-model")
    return model_selection.compare_on_later_documents(
        documents, candidates, HELD_OUT_FROM, output_dir
    )
