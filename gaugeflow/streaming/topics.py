"""Jobs that consume from or produce to broker topics."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.functions import folds
from gaugeflow.functions.text import decode_utf8
from gaugeflow.operators.lateness import is_late
from gaugeflow.operators.parsing import select_valid_rows, parse_readings, rejected
from gaugeflow.operators.quality import get_partition_max_times, topic_progress
from gaugeflow.operators.scan import (
    add_preceding_aggregates,
    add_running_aggregates,
    totals,
)
from gaugeflow.operators.windows import TimeWindows, assign_windows
from gaugeflow.sinks.tables import SeenKeysTable
from gaugeflow.sinks.topics import to_records, send_records, build_topic_writer
from gaugeflow.sources.topics import Topic, stream_topic
from gaugeflow.streaming.checkpoint import Checkpoint
from gaugeflow.streaming.job import MicroBatchJob, StreamJob, UpsertJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

_OFFSET_KEY_COLUMNS = ("partition_no", "offset_no")
_CONSUMED_OFFSETS = SeenKeysTable("taken", _OFFSET_KEY_COLUMNS, 1 << 20)


@dataclass(frozen=True, kw_only=True)
class ConsumerJob(MicroBatchJob):
    """Base class for jobs that process each `source` record exactly once, even if redelivered.

    A record above its partition's highest consumed offset is new. Brokers deliver in offset order,
    so any other record is a duplicate. File-based topics have no ordering guarantee, so their
    remaining records are deduplicated against the offsets actually consumed.
    """

    feeds = ("topic_records",)
    committed_only: ClassVar[bool] = True

    source: Topic
    group: str | None = None
    start_at: str = "latest"

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the source stream to pass to `start`, `catch_up` or `finish`."""
        return stream_topic(
            spark, self.source, self.group, self.start_at, self.committed_only
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        records = records.filter(F.col("topic") == self.source.name)
        records = records.filter("txn_committed") if self.committed_only else records
        return records.select(
            *_OFFSET_KEY_COLUMNS, "value_bytes", "record_time", "arrival_time"
        )

    def step(self, rows: DataFrame, batch: MicroBatch) -> None:
        records = batch.cache(rows.distinct())
        prior_offsets = batch.carried("offsets")
        if prior_offsets is not None:
            joined = records.join(prior_offsets, "partition_no", "left")
            new_records = joined.filter(
                "taken_up_to IS NULL OR offset_no > taken_up_to"
            )
            if not self.source.brokers:
                new_records = new_records.union(
                    batch.unrecorded(
                        _CONSUMED_OFFSETS, joined.filter("offset_no <= taken_up_to")
                    )
                )
            records = batch.cache(new_records.drop("taken_up_to"))
        if not self.source.brokers:
            batch.record(_CONSUMED_OFFSETS, records)
        max_offset_agg = {"taken_up_to": folds.highest("offset_no")}
        batch.carry(
            "offsets",
            totals(records, ["partition_no"], [], max_offset_agg, prior_offsets),
        )
        self.on_records(records, batch)

    @abstractmethod
    def on_records(self, records: DataFrame, batch: MicroBatch) -> None:
        """Process the deduplicated records of one micro-batch."""


@dataclass(frozen=True, kw_only=True)
class IngestTopic(ConsumerJob):
    """Append a topic's values as lines, flagging late records within each partition.

    A record is `late` if an earlier offset's event time exceeds its own by more than `disorder_ms`.
    """

    committed_only = False

    output: str
    disorder_ms: int = 10_000

    def on_records(self, records: DataFrame, batch: MicroBatch) -> None:
        lines = records.select(
            "partition_no",
            "offset_no",
            decode_utf8(F.col("value_bytes")).alias("line"),
            F.unix_millis("record_time").alias("event_ms"),
        )
        max_time_agg = {"mark": folds.highest("event_ms")}
        state = batch.carried("marks")
        with_max_time = add_preceding_aggregates(
            lines, ["partition_no"], ["offset_no"], max_time_agg, state
        )
        late_flag = is_late("event_ms", self.disorder_ms).alias("late")
        batch.append(self.output, with_max_time.select(*lines.columns, late_flag))
        batch.carry("marks", totals(lines, ["partition_no"], [], max_time_agg, state))


@dataclass(frozen=True, kw_only=True)
class TopicReadings(ConsumerJob):
    """Parse a topic's committed `id,ts,vc` values into typed readings for downstream jobs.

    `seq` starts at 1 and is ordered by arrival time, partition and offset. Null and invalid values
    are written to `rejects` with their offsets.
    """

    output: str
    rejects: str | None = None

    def on_records(self, records: DataFrame, batch: MicroBatch) -> None:
        readings = _parse_valid_readings(records, batch, self.rejects)
        seq_agg = {"seq": folds.count()}
        state = batch.carried("numbered")
        numbered = add_running_aggregates(
            readings,
            [],
            ["arrival_time", *_OFFSET_KEY_COLUMNS],
            seq_agg,
            state,
            batch.row_count,
        )
        batch.append(
            self.output, numbered.select("seq", "id", "ts", "vc", "arrival_time")
        )
        batch.carry("numbered", totals(readings, [], [], seq_agg, state))


@dataclass(frozen=True, kw_only=True)
class RelayTopic(ConsumerJob):
    """Copy the values of a topic's committed records to `target`, without loss or duplicates.

    Each output record's origin header holds its source `<partition>:<offset>`.
    """

    target: Topic

    def __post_init__(self):
        if self.source.overlaps(self.target):
            raise ValueError(f"the target must differ from the source, {self.source}")

    def on_records(self, records: DataFrame, batch: MicroBatch) -> None:
        origin = F.concat_ws(":", "partition_no", "offset_no")
        output_records = to_records(
            records, self.target.name, F.col("value_bytes"), batch.owner, origin
        )
        if self.target.brokers:
            batch.write(lambda: send_records(output_records, self.target))
        else:
            batch.append(self.target.location, output_records)


@dataclass(frozen=True, kw_only=True)
class TopicWindowTotals(ConsumerJob):
    """Upsert each sensor's totals per event-time window from a topic of `id,ts,vc` values.

    Allowed lateness is unbounded: a reading always updates its window in `output`, a `KeyedTable`.
    Null and invalid values are written to `rejects` with their offsets.
    """

    keys = ("id", "window_start")

    output: str
    rejects: str
    size_s: int = pinned(10)

    def on_records(self, records: DataFrame, batch: MicroBatch) -> None:
        readings = _parse_valid_readings(records, batch, self.rejects)
        windowed = assign_windows(readings, "ts", TimeWindows(self.size_s))
        batch.fold_into(self.output, self.keys, windowed, folds.count_and_sum())


@dataclass(frozen=True, kw_only=True)
class PublishLines(StreamJob):
    """Publish every line as a record. With `keyed`, its key is the text before the first comma."""

    feeds = ("sensor_lines",)

    target: Topic
    keyed: bool = False

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        key = F.substring_index("line", ",", 1) if self.keyed else None
        producer_id = Checkpoint(lines.sparkSession, self.checkpoint).owner
        records = to_records(
            lines, self.target.name, F.col("line"), producer_id, F.col("seq"), key
        )
        return build_topic_writer(records, self.target)


@dataclass(frozen=True, kw_only=True)
class PartitionCounts(UpsertJob):
    """Maintain record counts per topic partition, to monitor load and skew."""

    feeds = ("topic_records",)
    keys = ("topic", "partition_no")

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.keys).agg(F.count("*").alias("n"))


@dataclass(frozen=True, kw_only=True)
class TopicProgress(MicroBatchJob):
    """Append a report of lagging and idle partitions after every micro-batch."""

    feeds = ("topic_records",)
    output_mode = "complete"

    output: str
    idle_ms: int = 5000

    def prepare(self, records: DataFrame) -> DataFrame:
        return get_partition_max_times(records)

    def step(self, rows: DataFrame, batch: MicroBatch) -> None:
        batch.append(self.output, topic_progress(rows, self.idle_ms))


def _parse_valid_readings(
    records: DataFrame, batch: MicroBatch, rejects_path: str | None
) -> DataFrame:
    lines = records.withColumn("line", decode_utf8(F.col("value_bytes")))
    parsed = batch.take_in(parse_readings(lines).drop("line"))
    batch.append(rejects_path, rejected(parsed))
    return select_valid_rows(parsed)
