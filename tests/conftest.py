import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import EXAMPLE_COLUMNS, EXAMPLES, STOP_WORDS, create_df, write_lines
from tonegauge.operators.naive_bayes import Model, Settings, fit
from tonegauge.session import build_session
from tonegauge.sources.model_store import save_model


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder: Path) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(shared_folder),
        "spark.driver.memory": "4g",
        # The tests run too briefly for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def model(spark: SparkSession) -> Model:
    return fit(create_df(spark, EXAMPLES, EXAMPLE_COLUMNS), Settings(STOP_WORDS))


@pytest.fixture(scope="session")
def model_path(model: Model, tmp_path_factory: pytest.TempPathFactory) -> str:
    path = str(tmp_path_factory.mktemp("saved") / "model")
    save_model(model, path)
    return path


@pytest.fixture(scope="session")
def stop_words_path(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lines(tmp_path_factory.mktemp("words") / "stop.txt", *STOP_WORDS)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
