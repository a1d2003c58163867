"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from lastleg.session import get_session
from lastleg.settings import BLOCK_LINKS, BROADCAST_BYTES, HOT_KEY_ROWS
from tests.builders import write_dataset
from tests.messy import write_messy_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # A plan too large for codegen should fail the test rather than fall back to slower execution.
        "spark.sql.codegen.fallback": "false",
        # A time zone with DST exposes any step that does not treat timestamps as timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("lastleg-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def explain(
    capsys: pytest.CaptureFixture, configure: Callable[[str, object], None]
) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as untruncated text."""
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Lower thresholds so small inputs use the plans for hot keys, large graphs and non-broadcast joins."""
    configure(HOT_KEY_ROWS.key, 60)
    configure(BROADCAST_BYTES.key, 0)
    configure(BLOCK_LINKS.key, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def datasets() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(datasets: str) -> str:
    return f"{datasets}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(datasets: str) -> str:
    return f"{datasets}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_dataset(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
