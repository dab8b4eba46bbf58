"""Measure how late each row arrived and handle late data in windows.

A row's `mark` is the event-time high-water mark before it arrived. Spark's own watermark advances
only between micro-batches and drops late rows silently. `mark` is updated on every row, so results
do not depend on batch boundaries, and late rows can be counted, kept and merged in later.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import shift_time, watermark_ms
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.scan import (
    add_preceding_aggregates,
    add_running_aggregates,
    totals,
)
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    TimeWindows,
    assign_windows,
)

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"

# The largest absolute epoch second that leaves room for window arithmetic in a Spark timestamp.
_TIMESTAMP_LIMIT_S = 9 * 10**12


def with_event_time(
    df: DataFrame,
    seconds: Column | str,
    disorder_s: int | None,
    output_col: str = "event_time",
) -> DataFrame:
    """Add a timestamp from epoch seconds, with a Spark watermark unless `disorder_s` is None.

    Spark drops rows exactly on the watermark, so the delay includes one extra millisecond. The
    watermark starts at the epoch, so stateful operators drop earlier times.
    """
    limit = F.lit(_TIMESTAMP_LIMIT_S)
    clamped_seconds = F.when(
        F.isnotnull(seconds), F.greatest(-limit, F.least(seconds, limit))
    )
    df = df.withColumn(output_col, F.timestamp_seconds(clamped_seconds))
    if disorder_s is None:
        return df
    return df.withWatermark(output_col, f"{disorder_s * 1000 + 1} milliseconds")


def with_high_water_mark(
    df: DataFrame,
    time_col: str = "ts",
    order: str = "seq",
    row_count: int | None = None,
) -> DataFrame:
    """Add `mark`, the maximum time of all earlier rows (or null), and drop rows without a time."""
    marked_df = add_preceding_aggregates(
        df, [], [order], {"mark": folds.highest(time_col)}, row_count=row_count
    )
    return marked_df.filter(F.isnotnull(time_col))


def with_arrival_clock(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add `clock_ms`, the running maximum arrival time, unless the column already exists."""
    if "clock_ms" in df.columns:
        return df
    aggregates = {"clock_ms": folds.highest(F.unix_millis("arrival_time"))}
    return add_running_aggregates(df, [], ["seq"], aggregates, row_count=row_count)


def is_window_expired(mark: Column | str, delay_s: int) -> Column:
    """Return whether `mark` is at least `delay_s` past `window_end`, or false if `mark` is null."""
    return F.coalesce(shift_time(mark, -delay_s) >= F.col("window_end"), F.lit(False))


def status(disorder_s: int, lateness_s: int) -> Column:
    """Classify a row as `ON_TIME` until its window fires, `LATE` until it closes, else `DROPPED`."""
    return (
        F.when(is_window_expired("mark", disorder_s + lateness_s), DROPPED)
        .when(is_window_expired("mark", disorder_s), LATE)
        .otherwise(ON_TIME)
    )


def audit_lateness(
    df: DataFrame, disorder_s: int, time_col: str = "ts", order: str = "seq"
) -> DataFrame:
    """Add each row's `watermark_ms` at arrival, its event-time lag `behind_s` and a `late` flag."""
    lag_s = F.when(
        F.col("mark") > F.col(time_col), F.try_subtract("mark", time_col)
    ).otherwise(0)
    audit_cols = {
        "watermark_ms": watermark_ms("mark", disorder_s),
        "behind_s": lag_s,
        "late": is_late(time_col, disorder_s),
    }
    return (
        with_high_water_mark(df, time_col, order).withColumns(audit_cols).drop("mark")
    )


def is_late(time_col: str, max_lag: int) -> Column:
    """Return whether a row's time is more than `max_lag` behind its `mark`."""
    return F.coalesce(F.col(time_col) < shift_time("mark", -max_lag), F.lit(False))


def sweep_settings(
    df: DataFrame,
    size_s: int,
    delays_s: Sequence[int],
    latenesses_s: Sequence[int],
    time_col: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """Count rows by status for every combination of watermark delay and allowed lateness.

    One pass counts the rows past each distinct cutoff (a delay, or a delay plus a lateness). The
    results for each combination are differences of those counts.
    """
    settings = list(product(delays_s, latenesses_s))
    cutoffs = sorted({*delays_s, *map(sum, settings)})
    expired_counts = [
        F.count_if(is_window_expired("mark", cutoff)).alias(f"beyond_{cutoff}")
        for cutoff in cutoffs
    ]
    report_exprs = [
        f"struct({delay} AS delay_s, {lateness} AS lateness_s, n - beyond_{delay} AS n_on_time,"
        f" beyond_{delay} - beyond_{delay + lateness} AS n_late,"
        f" beyond_{delay + lateness} AS n_dropped)"
        for delay, lateness in settings
    ]
    return (
        assign_windows(
            with_high_water_mark(df, time_col, order), time_col, TimeWindows(size_s)
        )
        .agg(F.count("*").alias("n"), *expired_counts)
        .select(F.inline(F.array(*map(F.expr, report_exprs))))
    )


def compute_revision_deltas(
    tagged_df: DataFrame,
    keys: Sequence[str],
    sums: Folds,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Compute each window's revision deltas: one for all on-time rows, then one per late row.

    `tagged_df` has `seq`, window bounds and a `status`. `saved` holds previously computed deltas.
    """
    late_seq = F.when(F.col("status") == LATE, F.col("seq"))
    accepted_df = tagged_df.filter(F.col("status") != DROPPED).withColumn(
        "late_seq", late_seq
    )
    aggregates = {**sums, "last_seq": folds.highest("seq")}
    return totals(
        accepted_df, [*keys, *WINDOW_BOUND_COLUMNS, "late_seq"], [], aggregates, saved
    )


def accumulate_revisions(
    deltas: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals per window over the output of `compute_revision_deltas`.

    Revision 0 covers the on-time rows, and each late row adds a revision.
    """
    aggregates = {name: folds.total(name) for name in sum_cols}
    aggregates["revision"] = folds.count(F.isnotnull("late_seq"))
    return add_running_aggregates(
        deltas, [*keys, "window_start"], ["last_seq"], aggregates
    )


def source_folds(
    source_col: str, sources: Sequence, time_col: str, arrival_ms: Column
) -> Folds:
    """Build maximum event time and latest arrival aggregates for each of a few known sources."""
    aggregates = {}
    for index, source in enumerate(sources):
        is_source = F.col(source_col) == source
        aggregates[f"highest_{index}"] = folds.highest(
            F.when(is_source, F.col(time_col))
        )
        aggregates[f"seen_ms_{index}"] = folds.last_known(F.when(is_source, arrival_ms))
    return aggregates


def min_active_source_time(
    source_count: int, arrival_ms: Column, idle_ms: int
) -> Column:
    """Return the minimum high-water mark across non-idle sources, from running `source_folds`."""
    active_marks = [
        F.when(
            arrival_ms - F.col(f"seen_ms_{index}") < idle_ms, F.col(f"highest_{index}")
        )
        for index in range(source_count)
    ]
    return F.array_min(F.array(*active_marks))
