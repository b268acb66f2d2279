"""The standard tables of a project, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.settings import LdaSettings
from topicloom.operators.analysis import Analyzer
from topicloom.operators.word_sets import Lexicon
from topicloom.runtime.batches import spread
from topicloom.runtime.limits import collect_listing

# Names of the saved models used by the built-in queries.
CURRENT_MODEL = "news_em"
ONLINE_MODEL = "news_online"
LEGACY_MODEL = "legacy_em"

# Timestamps are timezone-naive and interpreted as UTC.
SCHEMAS = {
    "articles": "doc_id bigint, path string, source string, modified_at timestamp_ntz,"
    " section string, text string",
    "article_feed": "event_id bigint, doc_id bigint, path string, source string, op string,"
    " modified_at timestamp_ntz, arrived_at timestamp_ntz, text string",
    "documents": "doc_id bigint, text string",
    "raw_files": "path string, content binary",
    "segmented_docs": "doc_id bigint, source string, published_at timestamp_ntz, section string,"
    " tokens array<string>",
    "back_issues": "doc_id bigint, published_at timestamp_ntz, tokens array<string>",
    "bulletins": "doc_id bigint, text string",
    "matrix_lines": "file_name string, line_no bigint, line string",
    "word_lists": "file_name string, kind string, entry string",
    "saved_models": "model_name string, optimizer string, k int, alpha array<double>, beta double,"
    " max_iterations int, saved_at timestamp_ntz",
    "model_terms": "model_name string, term_index int, term string, mass array<double>",
}


class Tables:
    """Reader for the tables in a data directory, including its word lists and saved models."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting only ``columns``."""
        table = self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )
        return table.select(*columns) if columns else table

    def texts(self, *columns: str) -> DataFrame:
        """Read articles as ``(doc_id, *columns, text)``, partitioned across all cores."""
        return spread(self.read("articles", "doc_id", *columns, "text"), "doc_id")

    def token_lists(self, *columns: str) -> DataFrame:
        """Read segmented docs as ``(doc_id, *columns, tokens)``, partitioned across all cores."""
        return spread(
            self.read("segmented_docs", "doc_id", *columns, "tokens"), "doc_id"
        )

    def matrix_lines(self) -> DataFrame:
        return spread(self.read("matrix_lines"), "file_name", "line_no")

    def analyzed_articles(self, *columns: str) -> DataFrame:
        """Return each article's ``doc_id``, the given ``columns`` and model-ready ``tokens``."""
        return self.analyzer.analyze(self.texts(*columns))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("word_lists"))

    @property
    def analyzer(self) -> Analyzer:
        return Analyzer(self.lexicon)

    @cached_property
    def model_settings(self) -> dict[str, LdaSettings]:
        """The settings of the saved models, keyed by model name."""
        columns = ["model_name", "k", "optimizer", "max_iterations", "alpha", "beta"]
        rows = collect_listing(self.read("saved_models", *columns), "saved models")
        return {name: LdaSettings(*values) for name, *values in sorted(rows)}

    def model_terms(self) -> DataFrame:
        """Return ``(model_name, term_id, term, mass)`` for all saved models."""
        return self.read("model_terms").withColumnRenamed("term_index", "term_id")

    def vocabulary(self, name: str = CURRENT_MODEL) -> DataFrame:
        """Return ``(term_id, term)`` for one saved model."""
        return (
            self.model_terms()
            .filter(col("model_name") == name)
            .select("term_id", "term")
        )

    def model(self, name: str = CURRENT_MODEL) -> TopicModel:
        if name not in self.model_settings:
            raise ModelError(f"there is no saved model called {name!r}")
        terms = self.model_terms().filter(col("model_name") == name).drop("model_name")
        return TopicModel.from_terms(self.model_settings[name], terms)

    def models(self, optimizer: str | None = None) -> dict[str, TopicModel]:
        """Return the saved models keyed by name, optionally filtered by optimizer."""
        return {
            name: self.model(name)
            for name, settings in self.model_settings.items()
            if optimizer in (None, settings.optimizer)
        }
