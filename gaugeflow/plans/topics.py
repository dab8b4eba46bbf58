"""Queries that consume, relay and publish to topics, using directories to simulate brokers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.quality import (
    find_offset_gaps,
    get_partition_max_times,
    topic_progress,
)
from gaugeflow.sinks.tables import KeyedTable, read_appended, read_last_batch
from gaugeflow.sinks.topics import get_record_origin, read_published
from gaugeflow.sources.feeds import read_feed
from gaugeflow.sources.topics import Topic
from gaugeflow.storage import Folder
from gaugeflow.streaming.replay import Replay, create_job_paths
from gaugeflow.streaming.topics import (
    IngestTopic,
    PartitionCounts,
    PublishLines,
    RelayTopic,
    TopicProgress,
    TopicWindowTotals,
)


def _build_levels_replay(spark: SparkSession, sf_dir: str) -> tuple[Replay, Topic]:
    """Build a replay and source topic that deliver `levels` in offset order, as a broker would."""
    replay = Replay.of(spark, sf_dir, "topic_records", order="offset_no")
    return replay, Topic("levels", replay.landings[0].path)


def _create_temp_topic(spark: SparkSession, name: str) -> Topic:
    return Topic(name, Folder.scratch(spark, "topic").path)


def consumed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated `levels` records as text, flagged if over 10 s behind their partition."""
    replay, source = _build_levels_replay(spark, sf_dir)
    job = IngestTopic(
        source=source, start_at="earliest", **create_job_paths(spark, "output")
    )
    replay.through(job, job.subscribe(spark))
    return read_appended(spark, job.output)


def consumed_window_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum per sensor and 10 s window from committed `levels` records."""
    replay, source = _build_levels_replay(spark, sf_dir)
    paths = create_job_paths(spark, "output", "rejects")
    job = TopicWindowTotals(source=source, start_at="earliest", **paths)
    replay.through(job, job.subscribe(spark))
    return KeyedTable(spark, job.output, job.keys).read()


RELAYED_RECORDS_SQL = """
SELECT DISTINCT partition_no, offset_no, 'levels_copy' AS topic, hex(value_bytes) AS value_hex
FROM topic_records r WHERE r.topic = 'levels' AND txn_committed
"""


def relayed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records relayed to `levels_copy` with their source partition and offset."""
    replay, source = _build_levels_replay(spark, sf_dir)
    target = _create_temp_topic(spark, "levels_copy")
    job = RelayTopic(
        source=source, target=target, start_at="earliest", **create_job_paths(spark)
    )
    replay.through(job, job.subscribe(spark))
    origin = F.split(get_record_origin(), ":")
    return read_published(spark, target).select(
        origin[0].cast("int").alias("partition_no"),
        origin[1].cast("bigint").alias("offset_no"),
        "topic",
        F.hex("value").alias("value_hex"),
    )


def _publish_and_count(
    spark: SparkSession, sf_dir: str, feed: str, topic: str, keyed: bool
) -> DataFrame:
    job = PublishLines(
        target=_create_temp_topic(spark, topic), keyed=keyed, **create_job_paths(spark)
    )
    Replay.of(spark, sf_dir, feed).through(job)
    return (
        read_published(spark, job.target)
        .groupBy("topic", "key", "value")
        .count()
        .selectExpr(
            "topic", "hex(key) AS key_hex", "hex(value) AS value_hex", "count AS n"
        )
    )


PUBLISHED_TEXT_SQL = """
SELECT 'lines_out' AS topic, NULL::VARCHAR AS key_hex, hex(line) AS value_hex, count(*) AS n
FROM text_lines GROUP BY line
"""


def published_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the text lines without keys and count the consumer-visible records by value."""
    return _publish_and_count(spark, sf_dir, "text_lines", "lines_out", keyed=False)


PUBLISHED_SENSOR_LINES_SQL = """
SELECT 'levels_out' AS topic, hex(split_part(line, ',', 1)) AS key_hex, hex(line) AS value_hex,
    count(*) AS n
FROM sensor_lines GROUP BY line
"""


def published_sensor_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the sensor lines keyed by sensor ID and count the consumer-visible records."""
    return _publish_and_count(spark, sf_dir, "sensor_lines", "levels_out", keyed=True)


PARTITION_COUNTS_SQL = """
SELECT topic, partition_no, count(*) AS n FROM topic_records GROUP BY topic, partition_no
"""


def partition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records delivered per partition, including duplicates, across a restart."""
    job = PartitionCounts(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "topic_records", order="offset_no").through(job)
    return KeyedTable(spark, job.output, job.keys).read()


PARTITION_PROGRESS_SQL = """
SELECT *, max(event_ms) OVER (PARTITION BY topic) - event_ms AS lag_ms,
    min(event_ms) FILTER (NOT idle) OVER (PARTITION BY topic) AS progress_ms
FROM (
    SELECT topic, partition_no, epoch_ms(max(record_time)) AS event_ms,
        epoch_ms(max(arrival_time)) AS arrival_ms,
        max(arrival_ms) OVER (PARTITION BY topic) - arrival_ms >= 5000 AS idle
    FROM topic_records GROUP BY topic, partition_no)
"""


def partition_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report lag and idleness (5 s timeout) per partition, and event-time progress per topic."""
    return topic_progress(
        get_partition_max_times(read_feed(spark, sf_dir, "topic_records"))
    )


STREAMED_PARTITION_PROGRESS_SQL = PARTITION_PROGRESS_SQL


def streamed_partition_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest `partition_progress` report written by the streaming job."""
    job = TopicProgress(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "topic_records", order="offset_no").through(job)
    return read_last_batch(spark, job.output)


MISSING_OFFSETS_SQL = """
SELECT topic, partition_no, previous + 1 AS first_missing, offset_no - 1 AS last_missing
FROM (
    SELECT *, lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS previous
    FROM topic_records)
WHERE offset_no::HUGEINT - previous > 1
"""


def missing_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing offset ranges, to check the recorded topics for data loss."""
    return find_offset_gaps(read_feed(spark, sf_dir, "topic_records"))
