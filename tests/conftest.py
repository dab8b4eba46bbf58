import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeflow.operators.pieces import MIN_PIECE_ROWS_SETTING
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, build_session, session_settings
from tests import odd_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "gaugeflow-tests",
        {
            "spark.master": "local[*]",
            SHUFFLE_PARTITIONS_KEY: "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so code compilation dominates the runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Split even tiny inputs into chunks, as happens to hot keys at scale.
            MIN_PIECE_ROWS_SETTING: "2",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recordings() -> Path:
    """Return the test data directory containing `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-feeds")
    odd_feeds.write(data_dir, odd_feeds.build())
    return str(data_dir)


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Use fewer shuffle partitions and the normal chunk size to run many small micro-batches."""
    with session_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "2", MIN_PIECE_ROWS_SETTING: "1000"}
    ):
        yield
