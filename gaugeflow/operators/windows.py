"""Time-based, count-based and session window operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from gaugeflow.functions import folds
from gaugeflow.functions.clock import floor_to, shift_time
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.scan import add_running_aggregates, runs

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class TimeWindows:
    """Specification for tumbling or sliding windows of `size_s` seconds, with an exclusive end.

    Windows start at `offset_s` plus each multiple of `slide_s`. Omit `slide_s` for tumbling
    (contiguous, non-overlapping) windows.
    """

    size_s: int
    slide_s: int | None = None
    offset_s: int = 0

    def __post_init__(self):
        if self.size_s <= 0 or self.step_s <= 0 or self.step_s > self.size_s:
            raise ValueError(f"need 0 < slide <= size, got {self}")

    @property
    def step_s(self) -> int:
        return self.size_s if self.slide_s is None else self.slide_s


def assign_windows(
    rows: DataFrame, time_s: Column | str, windows: TimeWindows
) -> DataFrame:
    """Emit each row once per window that contains it, adding `WINDOW_BOUND_COLUMNS`.

    Times and bounds are in epoch seconds. Rows with a null time are dropped.
    """
    size, step = windows.size_s, windows.step_s
    rows = rows.withColumn("window_start", floor_to(time_s, step, windows.offset_s))
    if step < size:
        rows = (
            rows.withColumn("_back", _explode_offsets(size, step))
            .withColumn("window_start", F.try_subtract("window_start", "_back"))
            .drop("_back")
        )
    rows = rows.withColumn("window_end", shift_time("window_start", size))
    return rows.filter(
        F.isnotnull(time_s) & (F.try_subtract(time_s, "window_start") < size)
    )


def _explode_offsets(size: int, step: int) -> Column:
    """Generate one row for each multiple of `step` in the range [0, `size`)."""
    return F.explode(F.expr(f"sequence(0, {size - 1}, {step})"))


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: TimeWindows,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate rows by key and time window, adding `WINDOW_BOUND_COLUMNS` in epoch seconds.

    The `time` column holds epoch seconds or timestamps; TIMESTAMP_NTZ values are treated as UTC.
    For streaming input, use a watermarked timestamp (`lateness.with_event_time`) so that Spark
    can finalize windows.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    time_type = rows.schema[time].dataType
    if isinstance(time_type, IntegralType):
        return (
            assign_windows(rows, time, windows)
            .groupBy(*keys, *WINDOW_BOUND_COLUMNS)
            .agg(*agg_exprs)
        )

    durations = (windows.size_s, windows.step_s, windows.offset_s % windows.step_s)
    window = F.window(time, *(f"{seconds} seconds" for seconds in durations))
    if isinstance(time_type, TimestampNTZType):
        start = F.expr("CAST(window.start - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)")
    else:
        start = F.unix_seconds("window.start")
    bounds = start.alias("window_start"), (start + windows.size_s).alias("window_end")
    return (
        rows.groupBy(*keys, window).agg(*agg_exprs).select(*keys, *bounds, *aggregates)
    )


def members(order: str, *columns: str) -> Column:
    """Return an aggregate that collects a window's rows into a struct array sorted by `order`.

    The array grows with the number of rows in the window, so prefer counts and sums if possible.
    """
    return F.sort_array(F.collect_list(F.struct(order, *columns)))


def count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    slide: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the last `size` rows per key every `slide` rows; `window_no` is 1-based.

    The first windows are partial if `slide` is less than `size`. Trailing rows after a key's last
    window produce no output. Omit `slide` for tumbling windows of `size` rows.
    """
    numbered_df = add_running_aggregates(rows, keys, order, {"row_no": folds.count()})
    return aggregate_numbered_count_windows(
        numbered_df, keys, size, slide, **aggregates
    )


def aggregate_numbered_count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    size: int,
    slide: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Compute `count_windows` for rows that already have a 1-based `row_no` per key."""
    slide = size if slide is None else slide
    if size <= 0 or slide <= 0:
        raise ValueError(f"size and slide must be positive, got {size} and {slide}")
    next_closing_row = floor_to(shift_time("row_no", slide - 1), slide)
    return (
        rows.withColumn("_ahead", _explode_offsets(size, slide))
        .withColumn("_closing_row", next_closing_row + F.col("_ahead"))
        .filter(f"_closing_row - row_no < {size}")
        .groupBy(*keys, "_closing_row")
        .agg(
            F.max("row_no").alias("_last_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter("_last_row = _closing_row")
        .select(*keys, F.expr(f"_closing_row DIV {slide} AS window_no"), *aggregates)
    )


def sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_ms: Column | int,
    aggregates: Folds,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows by key into session windows bounded by `start_ms` and `end_ms`.

    Each row covers an interval of `gap_ms` starting at the timestamp `time`; overlapping or
    adjacent intervals merge into one session. The gap may vary by row, and rows with a null or
    non-positive gap are dropped. `tie_break` mitigates skew by allowing rows with the same key
    and time to be split across tasks.

    For streaming input, `time` needs a watermark. A session is emitted once the watermark
    passes its end.
    """
    gap = F.lit(gap_ms).cast("bigint")
    rows = rows.filter(F.isnotnull(time) & (gap > 0))
    if rows.isStreaming:
        return _stream_sessions(rows, keys, time, gap, aggregates, tie_break)
    intervals_df = rows.withColumn("start_ms", F.unix_millis(time))
    max_interval_end = folds.highest(F.col("start_ms") + gap)
    return runs(
        intervals_df,
        keys,
        ["start_ms", *tie_break],
        context={"_reach_ms": max_interval_end},
        opens=F.expr("start_ms > _reach_ms"),
        folds={"end_ms": max_interval_end, **aggregates},
    ).drop(*tie_break)


def _stream_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_ms: Column,
    aggregates: Folds,
    tie_break: Sequence[str],
) -> DataFrame:
    gap = F.make_interval(secs=gap_ms.cast("decimal(15, 0)") / 1000)
    sort_key = F.struct(time, *tie_break)
    agg_exprs = [
        fold.by_position(fold.value, sort_key).alias(name)
        for name, fold in aggregates.items()
    ]
    return (
        rows.groupBy(*keys, F.session_window(time, gap))
        .agg(*agg_exprs)
        .select(
            *keys,
            F.unix_millis("session_window.start").alias("start_ms"),
            F.unix_millis("session_window.end").alias("end_ms"),
            *aggregates,
        )
    )
