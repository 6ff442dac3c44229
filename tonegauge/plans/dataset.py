"""Shared inputs for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators import cleaning, naive_bayes, scoring
from tonegauge.sources import tables
from tonegauge.sources.csv_parts import unpack_files
from tonegauge.sources.model_store import save_model
from tonegauge.sources.stop_words import stop_word_lists, write_stop_words
from tonegauge.workspace import new_scratch_path

DEFAULT_STOP_LIST = "default"


class Dataset:
    """A directory of tables and the inputs a single query derives from it. Instances share no state.

    Jobs take paths as input, so the `*_path` and `*_files` methods stage data in the shared scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def table_path(self, name: str) -> str:
        return tables.table_path(self._data_dir, name)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self._data_dir, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table for tokenisation, repartitioning it if it is small."""
        return tables.repartition_small_input(self.table(name), self.table_path(name))

    def new_path(self, name: str) -> str:
        """Return a new scratch path for job output."""
        return new_scratch_path(self.spark, name)

    @cached_property
    def stop_word_lists(self) -> dict[str, list[str]]:
        return stop_word_lists(self.table("stop_words"))

    def stop_words_path(self, list_name: str = DEFAULT_STOP_LIST) -> str:
        """Write a stop-word list to a new file and return its path."""
        path = self.new_path("stop-words.txt")
        write_stop_words(self.spark, self.stop_word_lists.get(list_name, []), path)
        return path

    @cached_property
    def settings(self) -> naive_bayes.Settings:
        return naive_bayes.Settings(
            tuple(self.stop_word_lists.get(DEFAULT_STOP_LIST, []))
        )

    def with_tokens(self, posts: DataFrame) -> DataFrame:
        return cleaning.with_tokens(posts, self.settings.stop_words)

    def examples(self) -> DataFrame:
        return cleaning.build_training_examples(
            self.texts("training_posts"), self.settings.stop_words
        )

    @cached_property
    def model(self) -> naive_bayes.Model:
        """The model fitted on all training posts with the default stop words."""
        return naive_bayes.fit(self.examples(), self.settings)

    def model_path(self) -> str:
        """Save `model` to a new directory and return its path."""
        path = self.new_path("model")
        save_model(self.model, path)
        return path

    def clean_posts(self) -> DataFrame:
        return cleaning.clean_posts(self.texts("airline_posts"))

    def timed_posts(self) -> DataFrame:
        """Return the cleaned posts that have a parseable timestamp."""
        return cleaning.timed_posts(self.clean_posts())

    def scored_posts(self) -> DataFrame:
        return scoring.score_posts(self.clean_posts(), self.model)

    def scored_with_confidence(self) -> DataFrame:
        return scoring.score_posts_with_confidence(self.clean_posts(), self.model)

    def post_files(self) -> str:
        """Unpack the delivered post CSV files into a new directory and return its path."""
        return self._unpack("post_csv_lines")

    def training_files(self) -> str:
        """Unpack the delivered training CSV files into a new directory and return its path."""
        return self._unpack("training_csv_lines")

    def _unpack(self, name: str) -> str:
        path = self.new_path(name)
        unpack_files(self.table(name), path)
        return path
