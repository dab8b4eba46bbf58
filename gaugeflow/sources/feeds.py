"""Readers and explicit schemas for the gauge network's feeds. Schemas are never inferred.

`seq` is a unique sequence number assigned by the receiver and defines arrival order within a feed.
`arrival_time` is the receiver's wall-clock time, which may move backwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINES_SCHEMA = "seq bigint, line string, arrival_time timestamp"
READINGS_SCHEMA = "seq bigint, id string, ts bigint, vc int, arrival_time timestamp"
TOPIC_RECORDS_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, key_bytes binary, value_bytes binary,"
    " record_time timestamp, txn_committed boolean, arrival_time timestamp"
)

FEED_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "control_readings": READINGS_SCHEMA,
    "sensor_lines": LINES_SCHEMA,
    "threshold_rules": LINES_SCHEMA,
    "number_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "keepalives": "seq bigint, id string, ts int, arrival_time timestamp",
    "site_labels": "site_id bigint, label string, arrival_time timestamp",
    "site_tallies": "site_id bigint, label string, n int, arrival_time timestamp",
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double,"
        " props string"
    ),
}

_BATCH_BYTES = 100 << 30


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the recorded feed at `<data_dir>/<feed>.parquet`, either a file or a directory."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{data_dir}/{feed}.parquet")


def stream_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stream a recorded feed in place, with no ordering guarantee."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
        "maxBytesPerTrigger", _BATCH_BYTES
    )
    # The file stream source accepts a directory or a glob, but not a single file path.
    return reader.parquet(f"{data_dir}/{{{feed}}}.parquet")


def stream_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from `folder` and its subdirectories. Files must be added atomically.

    `max_files` splits a backlog into several micro-batches, oldest files first. If this delivers
    rows out of order, a job that relies on `seq` ordering stops before writing.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("recursiveFileLookup", True).load(folder)


def read_landing(
    spark: SparkSession, folder: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all files currently under `folder` as a batch DataFrame."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.option("recursiveFileLookup", True).load(folder)
