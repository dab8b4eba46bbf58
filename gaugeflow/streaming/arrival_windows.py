"""Arrival-time window and sessionization jobs."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.user_code import Aggregator, aggregate_with
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    TimeWindows,
    assign_windows,
    sessions,
)
from gaugeflow.streaming.job import LineJob, MicroBatchJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class ArrivalWindowJob(LineJob):
    """Base class for jobs that maintain one row per sensor and arrival-time window.

    Wall-clock time can move backward by any amount, so windows never close. Each micro-batch
    upserts the affected windows into `output`, a `KeyedTable` that is also the job's only state.
    """

    keys = ("id", *WINDOW_BOUND_COLUMNS)

    size_s: int = pinned(10)
    slide_s: int | None = pinned(None)
    offset_s: int = pinned(0)

    def windowed(self, readings_df: DataFrame) -> DataFrame:
        windows = TimeWindows(self.size_s, self.slide_s, self.offset_s)
        return assign_windows(readings_df, F.unix_seconds("arrival_time"), windows)


@dataclass(frozen=True, kw_only=True)
class ArrivalWindowSums(ArrivalWindowJob):
    """Maintain `aggregates` (count and sum by default) per sensor and arrival-time window."""

    aggregates: Folds = field(default_factory=folds.count_and_sum)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        windowed_df = self.windowed(df)
        batch.fold_into(self.output, self.keys, windowed_df, self.aggregates, ["seq"])


@dataclass(frozen=True, kw_only=True)
class ArrivalWindowLists(ArrivalWindowJob):
    """Collect readings per sensor and arrival-time window into an array sorted by `seq`."""

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        aggs = {
            "n": folds.count(),
            "members": folds.sorted_list(F.struct("seq", "ts", "vc")),
        }
        batch.fold_into(self.output, self.keys, self.windowed(df), aggs)


@dataclass(frozen=True, kw_only=True)
class ArrivalWindowAggregate(ArrivalWindowJob):
    """Apply a user-defined `aggregator` to levels per sensor and window, and upsert its `result`."""

    aggregator: Aggregator

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        windowed_df = self.windowed(df)
        existing_df = batch.current(self.output, self.keys, windowed_df)
        result_df = aggregate_with(
            windowed_df, self.keys, "vc", self.aggregator, existing_df
        )
        batch.upsert(self.output, self.keys, result_df)


@dataclass(frozen=True, kw_only=True)
class Sessions(MicroBatchJob):
    """Sessionize readings per sensor and append each session once arrival time passes its end.

    `gap_ms` is a SQL expression, so the session gap can vary per reading, e.g. `ts * 1000`.
    Readings must be delivered in arrival-time order.
    """

    feeds = ("readings",)
    holds_back = True

    output: str
    gap_ms: str = "5000"

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        time_exprs = "arrival_time", f"BIGINT({self.gap_ms}) AS gap_ms"
        return readings_df.selectExpr(
            "seq", "id", *time_exprs, "1 AS n", "vc AS vc_sum"
        )

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        batch.raise_marks(df, clock=F.unix_millis("arrival_time"))
        open_df = batch.carried("open")
        if open_df is not None:
            time_exprs = (
                "timestamp_millis(start_ms) AS arrival_time",
                "end_ms - start_ms AS gap_ms",
            )
            df = union_optional(
                df, open_df.selectExpr("0 AS seq", "id", *time_exprs, "n", "vc_sum")
            )
        aggs = {"n": folds.total("n"), "vc_sum": folds.total("vc_sum")}
        sessions_df = sessions(
            df, ["id"], "arrival_time", F.col("gap_ms"), aggs, tie_break=["seq"]
        )
        is_closed = F.col("end_ms") < batch.mark("clock")
        batch.append(self.output, batch.hold_until("open", sessions_df, is_closed))
