"""Timers modelled as rows: registered by aggregation, fired by a clock, cancelled by later rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import floor_to, shift_time
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.scan import add_running_aggregates


def build_timer_requests(
    df: DataFrame, keys: Sequence[str], deadline: Column
) -> DataFrame:
    """Select the keys, `deadline` and `seq` (as `set_seq`) of rows with a non-null deadline."""
    timer_cols = deadline.cast("bigint").alias("deadline"), F.col("seq").alias(
        "set_seq"
    )
    return df.select(*keys, *timer_cols).filter("deadline IS NOT NULL")


def set_timers(
    requests: DataFrame, keys: Sequence[str], cancellations: DataFrame | None = None
) -> DataFrame:
    """Deduplicate requests to one timer per key and `deadline`, keeping the first not cancelled."""
    timer_keys = [*keys, "deadline"]
    if cancellations is not None:
        requests = requests.join(cancellations, timer_keys, "left")
        requests = requests.filter("cancel_seq IS NULL OR set_seq > cancel_seq")
    return requests.groupBy(*timer_keys).agg(F.min("set_seq").alias("set_seq"))


def get_distinct_event_times(
    df: DataFrame, time_col: str = "ts", order: str = "seq"
) -> DataFrame:
    """Return each distinct non-null event `time` with its first occurrence, `first_seq`."""
    valid_df = df.filter(F.isnotnull(time_col))
    return valid_df.groupBy(F.col(time_col).alias("time")).agg(
        F.min(order).alias("first_seq")
    )


def fire_by_event_time(
    timers: DataFrame, event_times: DataFrame, disorder_s: int
) -> DataFrame:
    """Add `fired_seq`: the row at which each timer fires, or null while it is pending.

    A timer fires at the first row more than `disorder_s` past its deadline, or at the row that set
    it if it was already due.
    """
    fired_seq = F.when(F.isnotnull("due_seq"), F.greatest("due_seq", "set_seq")).alias(
        "fired_seq"
    )
    return _with_due_seq(timers, event_times, disorder_s).select(
        *timers.columns, fired_seq
    )


def find_timely_cancellations(
    requests: DataFrame, keys: Sequence[str], event_times: DataFrame, disorder_s: int
) -> DataFrame:
    """Return each timer's `cancel_seq`: the last cancellation received before it was due.

    A row is processed before it advances the clock, so the row that makes a timer due can still
    cancel it.
    """
    due_df = _with_due_seq(requests, event_times, disorder_s)
    timely_df = due_df.filter("due_seq IS NULL OR set_seq <= due_seq")
    return timely_df.groupBy(*keys, "deadline").agg(
        F.max("set_seq").alias("cancel_seq")
    )


def _with_due_seq(
    timers: DataFrame, event_times: DataFrame, disorder_s: int
) -> DataFrame:
    """Add `due_seq`: the first row more than `disorder_s` past each deadline, or null.

    A running minimum in descending time order finds that row without joining timers to event times.
    """
    events = union_optional(
        timers.withColumn("time", shift_time("deadline", disorder_s + 1)), event_times
    )
    sort_cols = {
        "_age": F.bitwise_not("time"),
        "_is_timer": F.isnotnull("set_seq"),
        "_seq": F.coalesce("set_seq", "first_seq"),
    }
    sortable_df = events.filter("time IS NOT NULL").withColumns(sort_cols)
    due_df = add_running_aggregates(
        sortable_df, [], list(sort_cols), {"due_seq": folds.lowest("first_seq")}
    )
    return due_df.filter("_is_timer").select(*timers.columns, "due_seq")


def find_uncancelled_timers(
    heartbeats: DataFrame, keys: Sequence[str], timeout_ms: int
) -> DataFrame:
    """Return heartbeats that are not followed by another for the same key within `timeout_ms`.

    `heartbeats` has `last_seen_ms` and `last_seq`, and the result adds `deadline_ms`. With time
    buckets one timeout wide, only a bucket's last heartbeat can time out, and only the next
    bucket's first heartbeat can cancel it. One groupBy with partial aggregation is thus enough.
    """
    bucket_start = floor_to("last_seen_ms", timeout_ms)
    is_current_bucket = F.col("_slots_back") == 0
    return (
        heartbeats.withColumn("_slots_back", F.explode(F.lit([0, 1])))
        .groupBy(
            *keys, (bucket_start - F.col("_slots_back") * timeout_ms).alias("_slot")
        )
        .agg(
            F.max(
                F.when(is_current_bucket, F.struct("last_seen_ms", "last_seq"))
            ).alias("sign"),
            F.min(F.when(~is_current_bucket, F.col("last_seen_ms"))).alias("next_ms"),
        )
        .withColumn("deadline_ms", F.col("sign.last_seen_ms") + timeout_ms)
        .filter("sign IS NOT NULL AND (next_ms IS NULL OR next_ms > deadline_ms)")
        .select(*keys, "sign.last_seen_ms", "deadline_ms", "sign.last_seq")
    )
