"""Processing-time windows and timers, for feeds without recorded arrival times.

Each reading gets the timestamp of its micro-batch. Spark advances the watermark only when rows
arrive, so a heartbeat row is added to each micro-batch to advance it while the feed is idle.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.functions import folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.parsing import select_valid_rows, parse_readings
from gaugeflow.operators.scan import totals
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    TimeWindows,
    assign_windows,
)
from gaugeflow.streaming.job import MicroBatchJob, StreamJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

_POLL_INTERVAL_S = 0.25


@dataclass(frozen=True, kw_only=True)
class ProcessingTimeJob(StreamJob):
    """Append `id`, `start_ms`, `due_ms`, `n`, `vc_sum` and the emission time, `fired_ms`.

    Invalid lines are counted in the query's progress, as the observed metric `lines.rejected`.
    """

    feeds = ("sensor_lines",)

    output: str
    trigger_s: int = 1

    @abstractmethod
    def due_groups(self, timestamped: DataFrame) -> DataFrame:
        """Aggregate by sensor and watermarked time, returning `start` and `due` as timestamps."""

    @abstractmethod
    def releasing_watermark(self, arrival_s: float) -> float:
        """Return the watermark (epoch seconds) needed to emit a reading arriving at `arrival_s`."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        parsed = parse_readings(lines.select("line"))
        observed = parsed.observe("lines", F.count("reason").alias("rejected"))
        timestamped = _add_heartbeat_and_arrival_time(
            select_valid_rows(observed).select("id", "vc")
        )
        result = (
            self.due_groups(timestamped)
            .filter("n > 0")
            .selectExpr(
                "id",
                "unix_millis(start) AS start_ms",
                "unix_millis(due) AS due_ms",
                "n",
                "vc_sum",
                "unix_millis(current_timestamp()) AS fired_ms",
            )
        )
        return result.writeStream.format("parquet").option("path", self.output)

    def catch_up(self, lines: DataFrame) -> None:
        """Run until the feed has no new data and all pending results have been emitted."""
        query = self.start(lines)
        target_watermark_s = None
        try:
            while not query.awaitTermination(_POLL_INTERVAL_S):
                batches = [
                    batch for batch in query.recentProgress if "max" in batch.eventTime
                ]
                for batch in batches:
                    # State restored from a previous run predates the first micro-batch.
                    if target_watermark_s is None or batch.sources[0].numInputRows:
                        target_watermark_s = self.releasing_watermark(
                            _iso_to_epoch_s(batch.eventTime["max"])
                        )
                if (
                    batches
                    and _iso_to_epoch_s(batches[-1].eventTime["watermark"])
                    >= target_watermark_s
                ):
                    break
        finally:
            query.stop()


@dataclass(frozen=True, kw_only=True)
class ProcessingTimeWindows(ProcessingTimeJob):
    """Emit each sensor's count and sum as each `size_s` processing-time tumbling window closes."""

    size_s: int = pinned(10)

    def due_groups(self, timestamped: DataFrame) -> DataFrame:
        return (
            timestamped.withWatermark("arrival_time", "0 seconds")
            .groupBy("id", F.window("arrival_time", f"{self.size_s} seconds"))
            .agg(F.count("vc").alias("n"), F.sum("vc").alias("vc_sum"))
            .selectExpr("*", "window.start", "window.end AS due")
        )

    def releasing_watermark(self, arrival_s: float) -> float:
        return (arrival_s // self.size_s + 1) * self.size_s


@dataclass(frozen=True, kw_only=True)
class ProcessingTimeTimers(ProcessingTimeJob):
    """Fire a processing-time timer `delay_s` seconds after a sensor's readings arrive."""

    delay_s: int = 5

    def due_groups(self, timestamped: DataFrame) -> DataFrame:
        return (
            timestamped.withWatermark("arrival_time", f"{self.delay_s} seconds")
            .groupBy("id", "arrival_time")
            .agg(F.count("vc").alias("n"), F.sum("vc").alias("vc_sum"))
            .withColumnRenamed("arrival_time", "start")
            .withColumn("due", F.expr(f"start + INTERVAL {self.delay_s} SECONDS"))
        )

    def releasing_watermark(self, arrival_s: float) -> float:
        return arrival_s


@dataclass(frozen=True, kw_only=True)
class ProcessingTimeSessions(MicroBatchJob):
    """Close per-sensor sessions and sliding windows on processing time, even if the feed is idle.

    Each reading is written to `stamps` with a non-decreasing `stamp_ms`. A session ends `gap_ms`
    after its last timestamp. Sessions and windows are written to `sessions` and `windows` once
    their end time has passed.
    """

    feeds = ("readings",)

    stamps: str
    sessions: str
    windows: str
    gap_ms: int = pinned(5000)
    size_s: int = pinned(10)
    slide_s: int = pinned(2)
    trigger_s: int = 1

    def prepare(self, readings: DataFrame) -> DataFrame:
        return _add_heartbeat_and_arrival_time(
            readings.selectExpr("seq", "id", "true AS is_reading")
        )

    def step(self, rows: DataFrame, batch: MicroBatch) -> None:
        was_idle = self._is_idle(batch)
        clock_ms = F.greatest(F.unix_millis("arrival_time"), batch.mark_before("now"))
        rows = batch.take_in(
            rows, now=clock_ms, stamp=F.when(F.col("is_reading"), clock_ms)
        )
        if batch.id and was_idle and self._is_idle(batch):
            return
        now_ms = batch.mark("now")
        count_agg = {"n": folds.count()}
        timestamped = rows.filter("is_reading").select(
            "seq", "id", now_ms.alias("stamp_ms")
        )
        batch.append(self.stamps, timestamped)

        # All rows share one timestamp, so each extends its sensor's session unless it has expired.
        end_ms = F.col("stamp_ms") + self.gap_ms
        session_aggs = {
            "start_ms": folds.lowest("stamp_ms"),
            "end_ms": folds.highest(end_ms),
            **count_agg,
        }
        prior_sessions = union_optional(
            totals(timestamped.limit(0), ["id"], [], session_aggs),
            batch.carried("sessions"),
        )
        is_expired = F.col("end_ms") < now_ms
        batch.append(
            self.sessions,
            prior_sessions.filter(is_expired).withColumn("closed_ms", now_ms),
        )
        batch.carry(
            "sessions",
            totals(
                timestamped,
                ["id"],
                [],
                session_aggs,
                prior_sessions.filter(~is_expired),
            ),
        )

        window_spec = TimeWindows(self.size_s, self.slide_s)
        windowed = assign_windows(timestamped, F.expr("stamp_ms DIV 1000"), window_spec)
        counts = totals(
            windowed,
            ["id", *WINDOW_BOUND_COLUMNS],
            [],
            count_agg,
            batch.carried("windows"),
        )
        closed_windows = batch.hold_until(
            "windows", counts, F.col("window_end") * 1000 <= now_ms
        )
        batch.append(self.windows, closed_windows)

    def catch_up(self, readings: DataFrame) -> None:
        """Run until the feed has no new data and all sessions and windows have closed."""
        query, last_active_s = self.start(readings), None
        try:
            while not query.awaitTermination(_POLL_INTERVAL_S):
                batches = query.recentProgress
                for batch in batches:
                    if last_active_s is None or batch.sources[0].numInputRows:
                        last_active_s = (
                            _iso_to_epoch_s(batch.timestamp)
                            + batch.batchDuration / 1000
                        )
                if (
                    batches
                    and 1000 * (_iso_to_epoch_s(batches[-1].timestamp) - last_active_s)
                    > self._reach_ms
                ):
                    break
        finally:
            query.stop()

    @property
    def _reach_ms(self) -> int:
        return max(self.gap_ms, 1000 * self.size_s)

    def _is_idle(self, batch: MicroBatch) -> bool:
        last_reading_ms = batch.reached("stamp")
        return (
            last_reading_ms is None
            or batch.reached("now") > last_reading_ms + self._reach_ms
        )


def _add_heartbeat_and_arrival_time(readings: DataFrame) -> DataFrame:
    """Add one all-null heartbeat row per micro-batch and set `arrival_time` to the batch time."""
    reader = readings.sparkSession.readStream.format("rate-micro-batch")
    heartbeat = reader.options(rowsPerBatch=1, numPartitions=1).load().select()
    return union_optional(readings, heartbeat).withColumn(
        "arrival_time", F.current_timestamp()
    )


def _iso_to_epoch_s(iso_timestamp: str) -> float:
    return datetime.fromisoformat(iso_timestamp).timestamp()
