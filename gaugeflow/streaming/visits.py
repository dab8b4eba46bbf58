"""Deduplication and sessionization of user-supplied events, which must arrive in time order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.scan import runs, totals
from gaugeflow.streaming.job import MicroBatchJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class DeduplicateRows(MicroBatchJob):
    """Deduplicate on all columns and append each distinct row once.

    Duplicates share a timestamp, so only rows with the latest timestamp are kept in state. An
    earlier timestamp fails the job before it writes. Rows with a null timestamp go to `rejects`.
    """

    feeds = ("events",)

    output: str
    rejects: str | None = None
    time_column: str = pinned("ts")

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        time_us = F.unix_micros(self.time_column)
        state_df = batch.carried("latest")
        df = batch.take_in(df, clock=time_us)
        batch.append(self.rejects, df.filter(time_us.isNull()))
        valid_df = df.filter(time_us.isNotNull())
        if (
            state_df is not None
            and not valid_df.filter(time_us < batch.mark_before("clock")).isEmpty()
        ):
            raise ValueError(f"rows must land in the order of {self.time_column}")
        new_df = (
            valid_df.distinct()
            if state_df is None
            else valid_df.distinct().subtract(state_df)
        )
        batch.append(self.output, new_df)
        latest_df = union_optional(valid_df, state_df).filter(
            time_us == batch.mark("clock")
        )
        batch.carry("latest", latest_df.distinct())


@dataclass(frozen=True, kw_only=True)
class Visits(MicroBatchJob):
    """Append each key's visits: sessions of consecutive events at most `gap_s` apart.

    A visit has `first_us`, `last_us`, an event count `n`, and the sum of its finite values. It is
    written and evicted from state once the feed's event time is more than `gap_s` past its end.
    """

    feeds = ("events",)
    holds_back = True

    output: str
    key_column: str = pinned("user_id")
    time_column: str = pinned("ts")
    value_column: str = pinned("value")
    gap_s: int = pinned(5 * 3600)

    def prepare(self, events: DataFrame) -> DataFrame:
        """Convert each event with a non-null timestamp to a single-event visit."""
        time_us = F.unix_micros(self.time_column)
        value = F.col(self.value_column).cast("double")
        return events.filter(time_us.isNotNull()).select(
            self.key_column,
            time_us.alias("first_us"),
            time_us.alias("last_us"),
            F.lit(1).cast("bigint").alias("n"),
            F.when(F.abs(value) < float("inf"), value)
            .otherwise(0.0)
            .alias("value_sum"),
        )

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        df = batch.take_in(df, clock=F.col("last_us"))
        key = self.key_column
        sums = {name: folds.total(name) for name in ("n", "value_sum")}
        aggs = {"last_us": folds.highest("last_us"), **sums}
        gap_us = self.gap_s * 10**6
        partial_visits = batch.cache(
            totals(df, [key, "first_us"], [], aggs, batch.carried("open"))
        )
        visits = runs(
            partial_visits,
            [key],
            ["first_us"],
            context={"_reach_us": folds.highest("last_us")},
            opens=F.col("first_us") > F.col("_reach_us") + gap_us,
            folds=aggs,
        )
        is_closed = F.col("last_us") + gap_us < batch.mark("clock")
        batch.append(self.output, batch.hold_until("open", visits, is_closed))
