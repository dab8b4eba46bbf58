import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, session_settings


@pytest.fixture(autouse=True)
def few_tasks_and_tiny_batches(spark) -> Iterator[None]:
    """Use small Arrow batches so that groups span batch boundaries, as they do at scale."""
    settings = {
        SHUFFLE_PARTITIONS_KEY: "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
