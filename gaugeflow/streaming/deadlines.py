"""Per-sensor timers. Each fires at most once, and pending timers do not fire at end of input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.clock import shift_time
from gaugeflow.operators.deadlines import (
    find_timely_cancellations,
    get_distinct_event_times,
    fire_by_event_time,
    set_timers,
    build_timer_requests,
)
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.parsing import null_if_invalid
from gaugeflow.sinks.tables import SeenKeysTable
from gaugeflow.streaming.job import LineJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

# Arbitrarily late readings can re-register a timer, so retain fired timers, partitioned by deadline hour.
_FIRED_TIMERS_S = SeenKeysTable("fired", ("id", "deadline"), 3600)
_FIRED_TIMERS_MS = SeenKeysTable("fired", ("id", "deadline"), 3_600_000)


@dataclass(frozen=True, kw_only=True)
class EventDeadlines(LineJob):
    """Register event-time timers from readings, and append each once the watermark passes it.

    `deadline` is a SQL expression over a reading's `id`, `ts` and `vc` that returns epoch seconds,
    or null for no timer. `cancel` is a similar expression that identifies a pending timer to cancel.
    A timer fires once the maximum event time is more than `disorder_s` past its deadline.
    """

    order = "seq"

    deadline: str = "try_add(ts, 5 - pmod(ts, 5))"
    cancel: str | None = None
    disorder_s: int = pinned(3)

    def marks(self) -> dict[str, Column]:
        return {"ts": null_if_invalid("ts")}

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        event_times_df = batch.cache(get_distinct_event_times(df))
        watermark = shift_time(batch.mark_before("ts"), -self.disorder_s)
        was_due = F.coalesce(F.col("deadline") < watermark, F.lit(False))

        cancelled_df = None
        if self.cancel is not None:
            cancel_requests_df = build_timer_requests(
                df, ["id"], F.expr(self.cancel)
            ).filter(~was_due)
            cancelled_df = batch.cache(
                find_timely_cancellations(
                    cancel_requests_df, ["id"], event_times_df, self.disorder_s
                )
            )
        requests_df = build_timer_requests(df, ["id"], F.expr(self.deadline))
        requests_df = union_optional(requests_df, batch.carried("pending"))
        timers_df = batch.cache(set_timers(requests_df, ["id"], cancelled_df))

        overdue_df = batch.unrecorded(_FIRED_TIMERS_S, timers_df.filter(was_due))
        upcoming_df = timers_df.filter(~was_due)
        evaluated_df = batch.cache(
            fire_by_event_time(upcoming_df, event_times_df, self.disorder_s)
        )
        fired_overdue_df = overdue_df.withColumn("fired_seq", F.col("set_seq"))
        fired_df = evaluated_df.filter("fired_seq IS NOT NULL").unionByName(
            fired_overdue_df
        )
        batch.append(self.output, fired_df)
        batch.record(_FIRED_TIMERS_S, fired_df)
        batch.carry(
            "pending", evaluated_df.filter("fired_seq IS NULL").drop("fired_seq")
        )


@dataclass(frozen=True, kw_only=True)
class ArrivalDeadlines(LineJob):
    """Append a timer event for each sensor `delay_ms` after each of its readings arrives.

    Timers are driven by the maximum arrival time seen so far. Arrival times may be arbitrarily out of order.
    """

    order = "seq"

    delay_ms: int = 5000

    def marks(self) -> dict[str, Column]:
        return {"clock": null_if_invalid(F.unix_millis("arrival_time"))}

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        requests_df = build_timer_requests(
            df, ["id"], F.unix_millis("arrival_time") + self.delay_ms
        )
        timers_df = batch.cache(
            set_timers(union_optional(requests_df, batch.carried("pending")), ["id"])
        )
        was_due = F.coalesce(
            F.col("deadline") <= batch.mark_before("clock"), F.lit(False)
        )
        is_due = F.col("deadline") <= batch.mark("clock")

        overdue_df = batch.unrecorded(_FIRED_TIMERS_MS, timers_df.filter(was_due))
        fired_df = timers_df.filter(is_due & ~was_due).unionByName(overdue_df)
        batch.append(self.output, fired_df.withColumnRenamed("deadline", "deadline_ms"))
        batch.record(_FIRED_TIMERS_MS, fired_df)
        batch.carry("pending", timers_df.filter(~is_due))
