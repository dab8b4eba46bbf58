"""Multi-stage jobs in which each stage streams the typed output of the previous stage."""

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions import folds
from gaugeflow.operators.python_rows import Schema
from gaugeflow.sources.feeds import READINGS_SCHEMA, stream_landing
from gaugeflow.sources.topics import Topic, stream_topic
from gaugeflow.storage import Folder
from gaugeflow.streaming.event_windows import TopLevels
from gaugeflow.streaming.ingest import DeduplicateReadings
from gaugeflow.streaming.job import Job, StreamJob
from gaugeflow.streaming.keyed_state import KeyedRunningAggregates
from gaugeflow.streaming.topics import TopicReadings
from gaugeflow.streaming.visits import DeduplicateRows, Visits

Stages = Iterator[tuple[StreamJob, DataFrame]]


@dataclass(frozen=True, kw_only=True)
class ChainedJob(Job):
    """A job whose stages resume independently, with intermediate tables under `checkpoint`."""

    @abstractmethod
    def stages(self, stream: DataFrame) -> Stages:
        """Yield each stage and its input stream in execution order."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [stage.start(input_df) for stage, input_df in self.stages(stream)]

    def catch_up(self, stream: DataFrame) -> None:
        for stage, input_df in self.stages(stream):
            stage.catch_up(input_df)

    def finish(self, stream: DataFrame) -> None:
        for stage, input_df in self.stages(stream):
            stage.finish(input_df)

    def _own(self, stage_name: str, output: str | None = None) -> dict:
        return {
            "checkpoint": f"{self.checkpoint}/{stage_name}",
            "output": output or f"{self.checkpoint}/{stage_name}-output",
            "trigger_s": self.trigger_s,
            "partitions": self.partitions,
        }


@dataclass(frozen=True, kw_only=True)
class TopicTopLevels(ChainedJob):
    """Parse a topic's committed records, deduplicate them, and rank levels by frequency.

    Null and invalid values are written to `rejects` with their offsets.
    """

    feeds = ("topic_records",)

    source: Topic
    output: str
    rejects: str
    group: str | None = None
    start_at: str = "latest"
    memory_ms: int = 60_000
    size_s: int = 10
    slide_s: int = 5
    disorder_s: int = 3
    top: int = 2

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic stream to pass to `start`, `catch_up` or `finish`."""
        return stream_topic(
            spark, self.source, self.group, self.start_at, committed_only=True
        )

    def stages(self, stream: DataFrame) -> Stages:
        parse_job = TopicReadings(
            source=self.source, rejects=self.rejects, **self._own("readings")
        )
        yield parse_job, stream
        dedup_job = DeduplicateReadings(
            memory_ms=self.memory_ms, **self._own("resends")
        )
        yield dedup_job, _stream_stage_output(
            stream.sparkSession, parse_job, READINGS_SCHEMA
        )
        window_kwargs = {
            "size_s": self.size_s,
            "slide_s": self.slide_s,
            "disorder_s": self.disorder_s,
        }
        ranking_job = TopLevels(
            top=self.top, **window_kwargs, **self._own("ranking", self.output)
        )
        yield ranking_job, _stream_stage_output(
            stream.sparkSession, dedup_job, READINGS_SCHEMA
        )


@dataclass(frozen=True, kw_only=True)
class VisitTotals(ChainedJob):
    """Deduplicate events, sessionize them into visits per key, and compute running totals.

    Each closed visit is appended with its `visit_no` and `value_total`, the key's running sum.
    Events must arrive in event-time order. Events without a timestamp are written to `rejects`.
    """

    feeds = ("events",)

    output: str
    rejects: str | None = None
    key_column: str = "user_id"
    time_column: str = "ts"
    value_column: str = "value"
    gap_s: int = 5 * 3600

    def stages(self, stream: DataFrame) -> Stages:
        spark = stream.sparkSession
        key_col = self.key_column
        time_col = self.time_column
        dedup_job = DeduplicateRows(
            time_column=time_col, rejects=self.rejects, **self._own("events")
        )
        yield dedup_job, stream
        column_kwargs = {
            "key_column": key_col,
            "time_column": time_col,
            "value_column": self.value_column,
        }
        visits_job = Visits(gap_s=self.gap_s, **column_kwargs, **self._own("visits"))
        yield visits_job, _stream_stage_output(spark, dedup_job, stream.schema)
        aggs = {"visit_no": folds.count(), "value_total": folds.total("value_sum")}
        stage_kwargs = self._own("totals", self.output)
        totals_job = KeyedRunningAggregates(
            keys=(key_col,), order="first_us", aggregates=aggs, **stage_kwargs
        )
        yield totals_job, _stream_stage_output(
            spark, visits_job, visits_job.prepare(stream).schema
        )


def _stream_stage_output(
    spark: SparkSession, stage: StreamJob, schema: Schema
) -> DataFrame:
    return stream_landing(spark, Folder(spark, stage.output).create().path, schema)
