"""Read records from Kafka or from a file-backed topic."""

from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.feeds import TOPIC_RECORDS_SCHEMA, stream_landing

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A topic name and location: `kafka://host:port,host:port` or a directory path.

    Kafka locations require Spark's Kafka connector on the classpath.
    """

    name: str
    location: str

    @classmethod
    def parse(cls, address: str) -> Self:
        """Parse a `name@location` address."""
        name, _, location = address.partition("@")
        if not name or not location:
            raise ValueError(f"expected name@location, got {address!r}")
        return cls(name, location)

    @property
    def brokers(self) -> str | None:
        return (
            self.location.removeprefix(_KAFKA_SCHEME)
            if self.location.startswith(_KAFKA_SCHEME)
            else None
        )

    def overlaps(self, other: Self) -> bool:
        """Return whether writes to one topic would be visible to a consumer of the other."""
        if self.brokers and other.brokers:
            shared_brokers = set(self.brokers.split(",")) & set(
                other.brokers.split(",")
            )
            return self.name == other.name and bool(shared_brokers)
        path = PurePosixPath(self.location)
        other_path = PurePosixPath(other.location)
        return path.is_relative_to(other_path) or other_path.is_relative_to(path)


def build_consumer_options(
    topic: Topic, group_id: str | None, starting_offsets: str, committed_only: bool
) -> dict[str, str]:
    options = {
        "kafka.bootstrap.servers": topic.brokers,
        "subscribe": topic.name,
        "startingOffsets": starting_offsets,
        "kafka.isolation.level": (
            "read_committed" if committed_only else "read_uncommitted"
        ),
    }
    return options | {"kafka.group.id": group_id} if group_id else options


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    committed_only: bool = False,
) -> DataFrame:
    """Stream a topic's records with the columns of `TOPIC_RECORDS_SCHEMA`.

    `starting_offsets` is `latest`, `earliest` or offsets as JSON, and is ignored once the job has a
    checkpoint. A file-backed topic has no consumer groups and is always read from the beginning.
    """
    if topic.brokers:
        options = build_consumer_options(
            topic, group_id, starting_offsets, committed_only
        )
        reader = spark.readStream.format("kafka").options(**options)
        return from_kafka(reader.load(), committed_only)
    records_df = stream_landing(spark, topic.location, TOPIC_RECORDS_SCHEMA)
    records_df = records_df.filter(F.col("topic") == topic.name)
    return records_df.filter("txn_committed") if committed_only else records_df


def from_kafka(records_df: DataFrame, committed_only: bool) -> DataFrame:
    """Rename the Kafka columns. `txn_committed` is true if `committed_only`, otherwise null."""
    return records_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
        F.col("timestamp").alias("record_time"),
        F.lit(committed_only or None).cast("boolean").alias("txn_committed"),
        F.current_timestamp().alias("arrival_time"),
    )
