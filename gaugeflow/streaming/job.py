"""Base classes for streaming jobs. A job is an immutable configuration applied to input streams.

    job = TopLevels(output="/tables/top", checkpoint="/checkpoints/top")
    job.start(lines)       # run until stopped
    job.catch_up(lines)    # or: process all available input, then stop
    job.finish(lines)      # or: at end of input, also flush pending results

Progress and state are saved under `checkpoint` and survive a stop or a crash. Each output belongs
to one checkpoint, so use new directories for both when starting from scratch.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, fields
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.operators.parsing import (
    select_valid_rows,
    validate_readings,
    parse_readings,
    rejected,
)
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, session_settings
from gaugeflow.streaming.checkpoint import (
    PROGRESS,
    Checkpoint,
    save_or_validate_settings,
)
from gaugeflow.streaming.micro_batch import REJECTED, MicroBatch

_JOB_FINISHED_MESSAGE = "the job was finished and takes no more input"

# Micro-batch caches last only seconds, so compression and many small partitions aren't worth the cost.
_MICRO_BATCH_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_start_lock = Lock()


def pinned(default: Any) -> Any:
    """Declare a job field that checkpointed state depends on and that must not change between runs."""
    return field(default=default, metadata={"pinned": True})


@dataclass(frozen=True, kw_only=True)
class Job(ABC):
    """Base class for jobs that run as one or more streaming queries."""

    feeds: ClassVar[tuple[str, ...]]
    """Input feed names in argument order, as defined in `sources.feeds.FEED_SCHEMAS`."""

    checkpoint: str
    trigger_s: int = 10
    partitions: int | None = None
    """Overrides the session's shuffle partition count. The state store keeps the first run's count."""

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery | list[StreamingQuery]:
        """Trigger a micro-batch every `trigger_s` seconds until the returned queries are stopped."""

    @abstractmethod
    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""

    def finish(self, *streams: DataFrame) -> None:
        """Process the remaining input of a feed that has ended, and flush any pending results."""
        self.catch_up(*streams)


@dataclass(frozen=True, kw_only=True)
class StreamJob(Job):
    """A job that runs end to end on Spark's built-in streaming operators and sinks."""

    required_settings: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        writer = self.writer(*streams).trigger(
            processingTime=f"{self.trigger_s} seconds"
        )
        return self._launch(streams[0].sparkSession, writer)

    def catch_up(self, *streams: DataFrame) -> None:
        writer = self.writer(*streams).trigger(availableNow=True)
        self._launch(streams[0].sparkSession, writer).awaitTermination()

    def _check_pinned(self, spark: SparkSession) -> None:
        pinned_names = [
            job_field.name
            for job_field in fields(self)
            if job_field.metadata.get("pinned")
        ]
        save_or_validate_settings(
            spark, self.checkpoint, {name: getattr(self, name) for name in pinned_names}
        )

    @property
    def _query_partitions(self) -> int | None:
        return self.partitions

    def _launch(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        self._check_pinned(spark)
        # A query copies the session configuration when it starts.
        overrides = (
            {SHUFFLE_PARTITIONS_KEY: str(self._query_partitions)}
            if self._query_partitions
            else {}
        )
        with _start_lock, session_settings(
            spark, {**self.required_settings, **overrides}
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint}/{PROGRESS}")


@dataclass(frozen=True, kw_only=True)
class MicroBatchJob(StreamJob):
    """A job that applies batch operators to each micro-batch via `foreachBatch`; see `micro_batch`."""

    output_mode: ClassVar[str] = "append"
    holds_back: ClassVar[bool] = False
    """Whether results are buffered pending later input. If so, a finished job rejects new input."""

    state_partitions: int | None = None
    """Overrides `partitions` for `prepare` and its state store, but not for `step`."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `step`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch of prepared rows."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        checkpoint = Checkpoint(streams[0].sparkSession, self.checkpoint)
        if checkpoint.final_id is not None:
            raise ValueError(_JOB_FINISHED_MESSAGE)
        return self._stepping(streams, checkpoint)

    def finish(self, *streams: DataFrame) -> None:
        if not self.holds_back:
            return self.catch_up(*streams)
        spark = streams[0].sparkSession
        self._check_pinned(spark)
        checkpoint = Checkpoint(spark, self.checkpoint)
        writer = self._stepping(streams, checkpoint).trigger(availableNow=True)
        self._launch(spark, writer).awaitTermination()
        checkpoint.make_next_batch_final()
        if not checkpoint.is_done(checkpoint.final_id):
            empty_dfs = [
                spark.createDataFrame([], stream.schema).limit(0) for stream in streams
            ]
            self._close_with(empty_dfs, checkpoint)

    def run_batch(self, *dfs: DataFrame) -> None:
        """Run the job on static DataFrames instead of streams. Requires a new checkpoint."""
        checkpoint = Checkpoint(dfs[0].sparkSession, self.checkpoint)
        if PROGRESS in checkpoint.root or checkpoint.is_done(0):
            raise ValueError(f"{self.checkpoint} belongs to an earlier run")
        checkpoint.make_next_batch_final()
        self._close_with(dfs, checkpoint)

    def rejected_so_far(self, spark: SparkSession) -> int:
        """Return the cumulative count of rejected rows, whether or not they were persisted."""
        checkpoint = Checkpoint(spark, self.checkpoint)
        if not (next_batch_id := checkpoint.next_id()):
            return 0
        return json.loads(checkpoint.done.read_text(str(next_batch_id - 1)))[
            "marks"
        ].get(REJECTED, 0)

    @property
    def _query_partitions(self) -> int | None:
        return self.state_partitions or self.partitions

    def _close_with(self, dfs: Sequence[DataFrame], checkpoint: Checkpoint) -> None:
        prepared_df = self.prepare(*dfs)
        MicroBatch(checkpoint, prepared_df.sparkSession, checkpoint.final_id).run(
            self.step, prepared_df
        )

    def _stepping(
        self, streams: Sequence[DataFrame], checkpoint: Checkpoint
    ) -> DataStreamWriter:
        settings = dict(_MICRO_BATCH_CONF)
        if self.state_partitions:
            partitions = self.partitions or streams[0].sparkSession.conf.get(
                SHUFFLE_PARTITIONS_KEY
            )
            settings[SHUFFLE_PARTITIONS_KEY] = str(partitions)

        def process_batch(df: DataFrame, batch_id: int) -> None:
            if not checkpoint.takes_input(batch_id):
                raise ValueError(_JOB_FINISHED_MESSAGE)
            with session_settings(df.sparkSession, settings), ExitStack() as stack:
                if self.output_mode != "append":
                    # Stage the rows: Spark commits state as they are read, which a replay might skip.
                    # Caching would preserve their lineage, causing every task in the step to
                    # report a metric for each state store partition.
                    df = stack.enter_context(checkpoint.staged(df))
                MicroBatch(checkpoint, df.sparkSession, batch_id).run(self.step, df)

        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(process_batch)


@dataclass(frozen=True, kw_only=True)
class UpsertJob(MicroBatchJob):
    """A job that runs a streaming aggregation in `prepare` and upserts changes into a `KeyedTable`."""

    output_mode = "update"
    keys: ClassVar[tuple[str, ...]]

    output: str

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        batch.upsert(self.output, self.keys, df)


@dataclass(frozen=True, kw_only=True)
class ReadingsJob(MicroBatchJob):
    """A job that consumes readings as raw `id,ts,vc` lines or as typed rows.

    Typed rows provide these fields in `key_column`, `time_column` and `value_column`. Invalid rows
    are counted, filtered out, and written to the `rejects` table if one is configured.
    """

    feeds = ("sensor_lines",)
    order: ClassVar[str | None] = None
    """The column that input must be ordered by, if the result is order-dependent."""

    output: str
    rejects: str | None = None
    key_column: str = "id"
    time_column: str = "ts"
    value_column: str = "vc"

    def prepare(self, df: DataFrame) -> DataFrame:
        if "line" in df.columns:
            return parse_readings(df)
        return validate_readings(
            df, self.key_column, self.time_column, self.value_column
        )

    def marks(self) -> dict[str, Column]:
        """Return the high-water mark expressions to evaluate on each micro-batch's prepared rows."""
        return {}

    def valid_rows(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        pruned_df = df.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        parsed_df = batch.take_in(pruned_df, self.order, **self.marks())
        batch.append(self.rejects, rejected(parsed_df))
        return select_valid_rows(parsed_df)


@dataclass(frozen=True, kw_only=True)
class LineJob(ReadingsJob):
    """A job that processes only the valid rows of each micro-batch."""

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        self.on_valid(self.valid_rows(df, batch), batch)

    @abstractmethod
    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process the valid, typed rows of one micro-batch."""
