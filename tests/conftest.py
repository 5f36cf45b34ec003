import os
from pathlib import Path

import duckdb
import pytest

from tests.support import FakeTopic
from txmetrics.session import build_session

# The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising compiler.
SHORT_RUN_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "txmetrics-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_RUN_JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each table in the data folder."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths on small inputs: no partition coalescing or broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.txmetrics.broadcastBytes": "-1",
            "spark.txmetrics.windowRows": "0",
        }
    )


@pytest.fixture
def topic(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def work(tmp_path) -> str:
    """Return the working directory for a streaming job's checkpoints and outputs."""
    return str(tmp_path / "work")
