"""Stream-stream join jobs."""

from abc import abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.functions import folds
from gaugeflow.functions.clock import floor_to, shift_time
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.joins import (
    SALT,
    interval_join,
    prefix_columns,
    salt_join_inputs,
    window_join,
)
from gaugeflow.operators.lateness import is_late
from gaugeflow.operators.scan import add_preceding_aggregates
from gaugeflow.operators.sketches import collect_hot_values
from gaugeflow.operators.transforms import union_feeds
from gaugeflow.streaming.alignment import build_feed_clock_exprs, align_feeds
from gaugeflow.streaming.job import MicroBatchJob, StreamJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

_SIDES = ("left", "right")
_READING_COLUMNS = ("seq", "id", "ts", "vc")


@dataclass(frozen=True, kw_only=True)
class StateStoreJoin(StreamJob):
    """A stream-stream join that buffers both sides in Spark's state store.

    Hot keys listed for either side are salted across `ways` buckets to reduce skew.
    """

    output: str
    hot_on_left: tuple[str, ...] = pinned(())
    hot_on_right: tuple[str, ...] = pinned(())
    ways: int = pinned(32)

    @abstractmethod
    def group(self) -> Column:
        """Return the join key as a string column, used to identify hot keys."""

    @abstractmethod
    def pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the two salted inputs. The join keys must include `SALT`."""

    def tuned_to(self, left_df: DataFrame, right_df: DataFrame, ways: int) -> Self:
        """Return a copy of this job that salts keys making up 1/`ways` of a side's historical rows."""
        key_dfs = (df.select(self.group().alias("name")) for df in (left_df, right_df))
        left_hot_keys, right_hot_keys = (
            tuple(collect_hot_values(df, "name", ways)) for df in key_dfs
        )
        return replace(
            self, hot_on_left=left_hot_keys, hot_on_right=right_hot_keys, ways=ways
        )

    def writer(self, left_df: DataFrame, right_df: DataFrame) -> DataStreamWriter:
        salted_dfs = salt_join_inputs(
            left_df,
            right_df,
            self.group(),
            self.hot_on_left,
            self.hot_on_right,
            self.ways,
        )
        return (
            self.pairs(*salted_dfs)
            .writeStream.format("parquet")
            .option("path", self.output)
        )


@dataclass(frozen=True, kw_only=True)
class JoinSites(StateStoreJoin):
    """Join site labels to site tallies with no time constraint, and append every match.

    State for both sides is retained indefinitely. Hot keys are `site_id` values.
    """

    feeds = ("site_labels", "site_tallies")

    def group(self) -> Column:
        return F.col("site_id").cast("string")

    def pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        join_keys = ["site_id", SALT]
        joined_df = prefix_columns(left_df, "left", join_keys).join(
            prefix_columns(right_df, "right", join_keys), join_keys
        )
        return joined_df.selectExpr(
            "site_id", "left_label", "right_label", "right_n AS n"
        )


@dataclass(frozen=True, kw_only=True)
class JoinInWindows(StateStoreJoin):
    """Join main and control readings on sensor and window, and append every match.

    Spark evicts a window's state once both feeds are `disorder_s` past it, so late rows may miss their
    matches. Hot keys, e.g. from a stuck sensor clock, have the format `<window_start>:<id>`.
    """

    feeds = ("readings", "control_readings")

    size_s: int = pinned(5)
    disorder_s: int = pinned(3)

    def group(self) -> Column:
        return F.concat_ws(":", floor_to("ts", self.size_s), "id")

    def pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined_df = window_join(
            left_df, right_df, ["id", SALT], "ts", self.size_s, self.disorder_s
        )
        return joined_df.select(
            "left_seq", "right_seq", "id", "window_start", "left_vc", "right_vc"
        )


@dataclass(frozen=True, kw_only=True)
class JoinInInterval(MicroBatchJob):
    """Interval-join two feeds on sensor and event time, writing each side's late rows separately.

    A right row matches from `lower_s` to `upper_s` after a left row. A row is late if it lags more
    than `disorder_s` behind the slower feed. Late rows skip the join and go to `left_late` or
    `right_late`; rows without a timestamp go to `rejects`. Each row is buffered until the other feed
    reaches its arrival time, with an optional timeout of `patience_ms` in arrival time.
    """

    feeds = ("readings", "control_readings")
    holds_back = True

    output: str
    left_late: str
    right_late: str
    rejects: str | None = None
    lower_s: int = pinned(-2)
    upper_s: int = pinned(2)
    disorder_s: int = pinned(3)
    patience_ms: int | None = None

    def prepare(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return union_feeds({"left": left_df, "right": right_df})

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        df = batch.take_in(df, **build_feed_clock_exprs(_SIDES))
        batch.append(self.rejects, df.filter("ts IS NULL"))
        aligned_df = align_feeds(
            df.filter("ts IS NOT NULL"), batch, _SIDES, self.patience_ms
        )
        tagged_df = batch.cache(self._tagged(aligned_df, batch))
        batch.append(
            self.left_late,
            tagged_df.filter("late AND feed = 'left'").select(*_READING_COLUMNS),
        )
        batch.append(
            self.right_late,
            tagged_df.filter("late AND feed = 'right'").select(*_READING_COLUMNS),
        )

        on_time_df = tagged_df.filter("NOT late AND id IS NOT NULL").drop("late")
        buffered_df = union_optional(
            on_time_df.withColumn("is_new", F.lit(True)), batch.carried("matchable")
        )
        left_df, right_df = (
            buffered_df.filter(F.col("feed") == side) for side in _SIDES
        )
        joined_df = interval_join(
            left_df, right_df, ["id"], "ts", self.lower_s, self.upper_s
        )
        output_cols = [
            "left_seq",
            "right_seq",
            "id",
            "left_ts",
            "right_ts",
            "left_vc",
            "right_vc",
        ]
        batch.append(
            self.output,
            joined_df.filter("left_is_new OR right_is_new").select(output_cols),
        )
        batch.carry(
            "matchable", buffered_df.filter(self._can_still_match(batch)).drop("is_new")
        )

    def _tagged(self, aligned_df: DataFrame, batch: MicroBatch) -> DataFrame:
        ts_by_side = {
            side: F.when(F.col("feed") == side, F.col("ts")) for side in _SIDES
        }
        row_count = batch.raise_marks(aligned_df, **ts_by_side)
        max_ts_aggs = {side: folds.highest(ts) for side, ts in ts_by_side.items()}
        preceding_max_df = add_preceding_aggregates(
            aligned_df,
            [],
            ["arrival_time", "feed", "seq"],
            max_ts_aggs,
            row_count=row_count,
        )
        high_water_mark = _min_watermark(
            *(F.greatest(side, batch.mark_before(side)) for side in _SIDES)
        )
        late_flag = is_late("ts", self.disorder_s).alias("late")
        return preceding_max_df.withColumn("mark", high_water_mark).select(
            "feed", *_READING_COLUMNS, late_flag
        )

    def _can_still_match(self, batch: MicroBatch) -> Column:
        """Return a predicate for rows that could still match a future on-time row."""
        max_offset_s = F.when(F.col("feed") == "left", self.upper_s).otherwise(
            -self.lower_s
        )
        watermark = shift_time(
            _min_watermark(*map(batch.mark, _SIDES)), -self.disorder_s
        )
        return F.coalesce(F.try_add("ts", max_offset_s) >= watermark, F.lit(True))


def _min_watermark(left: Column, right: Column) -> Column:
    return F.when(left.isNotNull() & right.isNotNull(), F.least(left, right))
