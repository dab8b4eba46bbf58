"""Stateful alerts for level jumps, dynamic thresholds and sensor inactivity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.alerts import (
    DEFAULT_THRESHOLD,
    filter_above_threshold,
    jumps,
    previous_reading_folds,
)
from gaugeflow.operators.deadlines import find_uncancelled_timers
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.parsing import null_if_invalid, parse_numbers
from gaugeflow.operators.scan import totals
from gaugeflow.streaming.alignment import (
    build_feed_clock_exprs,
    compute_alignment_watermark,
    align_feeds,
    with_clock,
)
from gaugeflow.streaming.job import LineJob, MicroBatchJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

_RULE_FEEDS = ("readings", "rules")


@dataclass(frozen=True, kw_only=True)
class JumpAlerts(LineJob):
    """Append the readings that differ by more than `limit` from their sensor's previous level.

    `forget_after_ms` is the state TTL. Once the feed's maximum arrival time has advanced by that
    much, the previous level is evicted and treated as 0.
    """

    order = "seq"

    limit: int = 10
    forget_after_ms: int = pinned(5000)

    def marks(self) -> dict[str, Column]:
        return {"clock": null_if_invalid(F.unix_millis("arrival_time"))}

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        df = with_clock(df, batch)
        state_df = batch.carried("levels")
        alerts_df = jumps(
            df, self.limit, forget_after_ms=self.forget_after_ms, saved=state_df
        )
        batch.append(self.output, alerts_df.select("seq", "id", "ts", "vc", "prev_vc"))
        levels_df = totals(df, ["id"], ["seq"], previous_reading_folds(), state_df)
        expiry_cutoff_ms = batch.mark("clock") - self.forget_after_ms
        batch.carry("levels", levels_df.filter(F.col("prev_ms") > expiry_cutoff_ms))


@dataclass(frozen=True, kw_only=True)
class RuleAlerts(LineJob):
    """Append the readings above a dynamic threshold, which a second feed updates at runtime.

    A reading is buffered until a later line arrives on the rule feed. Any line counts, so an empty
    one can serve as a heartbeat. `patience_ms` bounds the wait, but a rule may then arrive after
    its readings were evaluated. Setting it requires `late_rules`, the table for such rules.
    """

    feeds = ("sensor_lines", "threshold_rules")
    holds_back = True

    default_threshold: int = DEFAULT_THRESHOLD
    patience_ms: int | None = None
    late_rules: str | None = None

    def __post_init__(self):
        if self.patience_ms is not None and self.late_rules is None:
            raise ValueError(
                "patience_ms needs late_rules, a table for the rules that it misses"
            )

    def prepare(self, lines_df: DataFrame, rule_lines_df: DataFrame) -> DataFrame:
        readings_df = super().prepare(lines_df).withColumn("feed", F.lit("readings"))
        return union_optional(
            readings_df, parse_numbers(rule_lines_df).withColumn("feed", F.lit("rules"))
        )

    def marks(self) -> dict[str, Column]:
        return build_feed_clock_exprs(_RULE_FEEDS)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        prev_watermark_ms = compute_alignment_watermark(
            batch.mark_before, _RULE_FEEDS, self.patience_ms
        )
        late_rules_df = df.filter(
            (F.col("feed") == "rules")
            & (F.unix_millis("arrival_time") < prev_watermark_ms)
        )
        batch.append(
            self.late_rules, late_rules_df.select("seq", "arrival_time", "num")
        )

        aligned_df = align_feeds(df, batch, _RULE_FEEDS, self.patience_ms)
        readings_df = aligned_df.filter("feed = 'readings'").select(
            "seq", "id", "ts", "vc", "arrival_time"
        )
        new_rules_df = aligned_df.filter("feed = 'rules'").select(
            "seq", "arrival_time", "num"
        )
        rules_df = union_optional(new_rules_df, batch.carried("rule"))
        alerts_df = filter_above_threshold(
            readings_df, rules_df, self.default_threshold
        )
        batch.append(self.output, alerts_df.drop("arrival_time"))
        batch.carry(
            "rule", rules_df.orderBy(F.desc("arrival_time"), F.desc("seq")).limit(1)
        )


@dataclass(frozen=True, kw_only=True)
class SilenceAlerts(MicroBatchJob):
    """Append one alert each time a sensor is inactive for `timeout_ms`.

    Timers use the feed's arrival time, so a reading from any other sensor can trigger the alert.
    Readings must be ingested in arrival order.
    """

    feeds = ("readings",)

    output: str
    timeout_ms: int = 5000

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        heartbeat_exprs = "unix_millis(arrival_time) AS last_seen_ms", "seq AS last_seq"
        return readings_df.selectExpr("id", *heartbeat_exprs)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        batch.raise_marks(df, clock="last_seen_ms")
        heartbeats_df = union_optional(df, batch.carried("pending"))
        timers_df = batch.cache(
            find_uncancelled_timers(heartbeats_df, ["id"], self.timeout_ms)
        )
        is_overdue = F.col("deadline_ms") < batch.mark("clock")
        batch.append(self.output, timers_df.filter(is_overdue))
        batch.carry("pending", timers_df.filter(~is_overdue).drop("deadline_ms"))
