"""Arrival-time tracking and watermark alignment of multiple feeds across micro-batches."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.lateness import with_arrival_clock
from gaugeflow.streaming.micro_batch import MicroBatch


def with_clock(df: DataFrame, batch: MicroBatch) -> DataFrame:
    """Add `clock_ms`, the running maximum arrival time, starting from the `clock` high-water mark.

    Unlike the wall clock it is monotonic, so expired state can be evicted permanently.
    """
    clock_df = with_arrival_clock(df, batch.row_count)
    clock_ms = F.greatest("clock_ms", batch.mark_before("clock"))
    return batch.cache(clock_df.withColumn("clock_ms", clock_ms))


def build_feed_clock_exprs(feeds: Sequence[str]) -> dict[str, Column]:
    """Build the high-water mark expressions for `align_feeds`, one per `feed` column value."""
    arrival_ms = F.unix_millis("arrival_time")
    return {
        f"{feed}_clock": F.when(F.col("feed") == feed, arrival_ms) for feed in feeds
    }


def compute_alignment_watermark(
    get_high_water_mark: Callable[[str], Column],
    feeds: Sequence[str],
    max_lag_ms: int | None,
) -> Column:
    """Return the arrival time below which rows can be emitted, or null if none can be yet."""
    clocks = [get_high_water_mark(f"{feed}_clock") for feed in feeds]
    min_clock = F.when(reduce(and_, map(F.isnotnull, clocks)), F.least(*clocks))
    return (
        min_clock
        if max_lag_ms is None
        else F.greatest(min_clock, F.greatest(*clocks) - max_lag_ms)
    )


def align_feeds(
    df: DataFrame, batch: MicroBatch, feeds: Sequence[str], max_lag_ms: int | None
) -> DataFrame:
    """Return the rows below the alignment watermark and buffer the rest for a later micro-batch.

    Each feed must be ingested in arrival order, with the high-water marks from
    `build_feed_clock_exprs` already updated. A row is emitted once every feed has a later arrival,
    or any feed is more than `max_lag_ms` ahead of it. If `max_lag_ms` is None, the job waits
    indefinitely for an idle feed.
    """
    is_ready = F.unix_millis("arrival_time") < compute_alignment_watermark(
        batch.mark, feeds, max_lag_ms
    )
    return batch.hold_until(
        "waiting", union_optional(df, batch.carried("waiting")), is_ready
    )
