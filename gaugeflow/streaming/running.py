"""Per-sensor running aggregates over the full history. Their state never expires."""

from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from heapq import nlargest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.folds import Folds
from gaugeflow.functions.text import format_pairs
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.ranking import with_running_top_k
from gaugeflow.operators.running import running_histogram
from gaugeflow.operators.scan import add_running_aggregates
from gaugeflow.operators.windows import members, aggregate_numbered_count_windows
from gaugeflow.streaming.job import UpsertJob, pinned
from gaugeflow.streaming.keyed_state import (
    SensorHistoryJob,
    emit_prior_rows,
    resume_running_aggregates,
    stored_folds,
)
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class RunningAggregate(SensorHistoryJob):
    """Append each reading with its sensor's running `aggregates` (count and sum by default)."""

    aggregates: Folds = field(default_factory=folds.count_and_sum)

    def store(self, readings: DataFrame) -> DataFrame:
        return stored_folds(readings, ["id"], "seq", self.aggregates)

    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        result = resume_running_aggregates(
            rows, ["id"], ["seq"], self.aggregates, state, batch.row_count
        )
        return result.select("seq", "id", *self.aggregates)


@dataclass(frozen=True, kw_only=True)
class RunningAverage(RunningAggregate):
    """Append each reading with the running average of its sensor's levels."""

    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        return (
            super()
            .answer(rows, state, batch)
            .selectExpr("seq", "id", "vc_sum / n AS vc_avg")
        )


@dataclass(frozen=True, kw_only=True)
class RunningTopLevels(SensorHistoryJob):
    """Append each reading with its sensor's running top-k levels, where k is `top`."""

    top: int = pinned(3)

    def store(self, readings: DataFrame) -> DataFrame:
        top_k = emit_prior_rows(
            readings.select("id", "vc"), ["id"], partial(nlargest, self.top)
        )
        return top_k.select("id", F.array("vc").alias("top"))

    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        levels = rows.select("seq", "id", "vc")
        return with_running_top_k(levels, ["id"], ["seq"], "vc", self.top, state).drop(
            "vc"
        )


@dataclass(frozen=True, kw_only=True)
class RunningHistogram(SensorHistoryJob):
    """Append each reading with a running histogram of its sensor's levels."""

    def store(self, readings: DataFrame) -> DataFrame:
        return emit_prior_rows(
            readings.selectExpr("id", "vc", "1L AS n"), ["id"], _sum_counts_by_level
        )

    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        histograms = running_histogram(
            rows, ["id"], ["seq"], "vc", state, batch.row_count
        )
        return histograms.withColumnRenamed("counts", "level_counts")


@dataclass(frozen=True, kw_only=True)
class CountWindows(SensorHistoryJob):
    """Append a window of each sensor's last `size` readings every `slide` readings.

    Without `slide`, the windows are tumbling. A sensor's state holds its last `size` readings, with
    the oldest weighted to also count all evicted readings.
    """

    size: int = pinned(5)
    slide: int | None = pinned(None)

    def store(self, readings: DataFrame) -> DataFrame:
        return emit_prior_rows(
            _add_unit_weight(readings), ["id"], partial(_newest, size=self.size)
        )

    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        combined = union_optional(
            _add_unit_weight(rows).withColumn("is_new", F.lit(True)), state
        )
        row_no_agg = {"row_no": folds.total("weight")}
        windows = aggregate_numbered_count_windows(
            add_running_aggregates(
                combined, ["id"], ["seq"], row_no_agg, row_count=batch.row_count
            ),
            ["id"],
            self.size,
            self.slide,
            last_seq=F.max_by("seq", "row_no"),
            members=format_pairs(members("row_no", "ts", "vc"), "ts", "vc"),
            is_new=F.bool_or("is_new"),
        )
        return windows.filter("is_new").drop("is_new")


@dataclass(frozen=True, kw_only=True)
class SensorState(UpsertJob):
    """Upsert one row per sensor with its latest reading and cumulative aggregates."""

    feeds = ("readings",)
    keys = ("id",)

    def prepare(self, readings: DataFrame) -> DataFrame:
        peak_sort_key = F.when(F.isnotnull("vc"), F.struct("vc", F.bitwise_not("seq")))
        return readings.groupBy("id").agg(
            F.count("*").alias("n"),
            F.max("seq").alias("last_seq"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.max_by("vc", "seq").alias("last_vc"),
            F.sum("vc").alias("vc_sum"),
            F.try_divide(F.sum("vc"), F.count("vc")).alias("vc_avg"),
            F.min("vc").alias("vc_min"),
            F.max("vc").alias("vc_max"),
            F.max_by("seq", peak_sort_key).alias(
                "peak_seq"
            ),  # Break ties by earliest `seq`.
        )


def _sum_counts_by_level(counts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    level_counts = Counter()
    for (level, n), occurrences in Counter(counts).items():
        level_counts[level] += n * occurrences
    return list(level_counts.items())


def _add_unit_weight(readings: DataFrame) -> DataFrame:
    return readings.selectExpr("id", "seq", "ts", "vc", "1L AS weight")


def _newest(readings: list[tuple], size: int) -> list[tuple]:
    *newer, oldest = (reading[:-1] for reading in nlargest(size, readings))
    remaining_weight = sum(reading[-1] for reading in readings) - len(newer)
    return [*((*reading, 1) for reading in newer), (*oldest, remaining_weight)]
