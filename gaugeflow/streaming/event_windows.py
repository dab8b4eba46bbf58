"""Event-time window jobs.

Each reading is compared with the maximum event time of all preceding readings (its high-water mark,
`mark`), so results do not depend on micro-batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import watermark_ms
from gaugeflow.functions.text import format_pairs
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.lateness import (
    DROPPED,
    LATE,
    ON_TIME,
    is_window_expired,
    compute_revision_deltas,
    accumulate_revisions,
    min_active_source_time,
    source_folds,
    status,
    with_high_water_mark,
)
from gaugeflow.operators.parsing import null_if_invalid, parse_numbers
from gaugeflow.operators.ranking import rank_by_frequency
from gaugeflow.operators.scan import add_running_aggregates, totals
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    TimeWindows,
    assign_windows,
    members,
)
from gaugeflow.streaming.job import LineJob, MicroBatchJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch


def with_stream_high_water_mark(
    df: DataFrame, batch: MicroBatch, time_col: str = "ts"
) -> DataFrame:
    """Apply `with_high_water_mark` across micro-batches, using the saved mark named `time_col`."""
    marked_df = with_high_water_mark(df, time_col, row_count=batch.row_count)
    return marked_df.withColumn("mark", F.greatest("mark", batch.mark_before(time_col)))


@dataclass(frozen=True, kw_only=True)
class EventTimeJob(LineJob):
    """Base class for jobs that track the maximum event time in the `ts` high-water mark."""

    order = "seq"

    def marks(self) -> dict[str, Column]:
        return {"ts": null_if_invalid("ts")}


@dataclass(frozen=True, kw_only=True)
class TopLevels(EventTimeJob):
    """Append the `top` most frequent levels of each sliding window once it closes.

    A window closes when the maximum event time is `disorder_s` past its end. The only state is the
    per-level counts of open windows.
    """

    holds_back = True

    size_s: int = pinned(10)
    slide_s: int = pinned(5)
    disorder_s: int = pinned(3)
    top: int = 2

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        windowed_df = assign_windows(
            with_stream_high_water_mark(df, batch),
            "ts",
            TimeWindows(self.size_s, self.slide_s),
        )
        on_time_df = windowed_df.filter(~is_window_expired("mark", self.disorder_s))
        aggs = {"n": folds.count()}
        counts_df = totals(
            on_time_df, ["window_end", "vc"], [], aggs, batch.carried("open")
        )
        closed_df = batch.hold_until(
            "open", counts_df, is_window_expired(batch.mark("ts"), self.disorder_s)
        )
        batch.append(self.output, rank_by_frequency(closed_df, "vc", self.top))


@dataclass(frozen=True, kw_only=True)
class EventWindows(EventTimeJob):
    """Append each sensor's readings per window once event time is `disorder_s` past the window end."""

    holds_back = True

    size_s: int = pinned(10)
    disorder_s: int = pinned(3)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        windowed_df = assign_windows(
            with_stream_high_water_mark(df, batch), "ts", TimeWindows(self.size_s)
        )
        on_time_df = windowed_df.filter(
            ~is_window_expired("mark", self.disorder_s)
        ).drop("mark", "arrival_time")
        buffered_df = union_optional(on_time_df, batch.carried("open"))
        closed_df = batch.hold_until(
            "open", buffered_df, is_window_expired(batch.mark("ts"), self.disorder_s)
        )
        members_col = format_pairs(members("seq", "ts", "vc"), "ts", "vc").alias(
            "members"
        )
        result_df = closed_df.groupBy("id", *WINDOW_BOUND_COLUMNS).agg(
            F.count("*").alias("n"), members_col
        )
        batch.append(self.output, result_df)


@dataclass(frozen=True, kw_only=True)
class LateReadings(EventTimeJob):
    """Route accepted readings to `output` and those beyond the allowed lateness to `late`.

    A window fires `disorder_s` after its end and accepts late readings for another `lateness_s`.
    """

    late: str
    size_s: int = pinned(10)
    disorder_s: int = pinned(3)
    lateness_s: int = pinned(5)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        windowed_df = assign_windows(
            with_stream_high_water_mark(df, batch), "ts", TimeWindows(self.size_s)
        )
        status_col = status(self.disorder_s, self.lateness_s)
        tagged_df = batch.cache(windowed_df.withColumn("status", status_col))
        is_dropped = F.col("status") == DROPPED
        watermark = watermark_ms("mark", self.disorder_s).alias("watermark_ms")
        dropped_df = tagged_df.filter(is_dropped).select(
            *df.columns, "window_start", watermark
        )
        batch.append(self.late, dropped_df)
        self.on_accepted(tagged_df.filter(~is_dropped).drop("mark"), batch)

    def on_accepted(self, accepted_df: DataFrame, batch: MicroBatch) -> None:
        batch.append(self.output, accepted_df)


@dataclass(frozen=True, kw_only=True)
class WindowRevisions(LateReadings):
    """Append each sensor's window totals when the window fires, and again for each late reading."""

    holds_back = True

    def on_accepted(self, accepted_df: DataFrame, batch: MicroBatch) -> None:
        aggs = folds.count_and_sum()
        delta_aggs = {**aggs, "unsent": folds.highest(F.lit(True))}
        deltas_df = batch.cache(
            compute_revision_deltas(
                accepted_df, ["id"], delta_aggs, batch.carried("open")
            )
        )
        has_fired = is_window_expired(batch.mark("ts"), self.disorder_s) | F.lit(
            batch.final
        )
        revisions_df = accumulate_revisions(
            deltas_df.filter(has_fired), ["id"], list(aggs)
        ).filter("unsent")
        batch.append(
            self.output,
            revisions_df.select("id", "window_start", "revision", *aggs, "last_seq"),
        )
        open_df = deltas_df.filter(
            ~is_window_expired(batch.mark("ts"), self.disorder_s + self.lateness_s)
        )
        batch.carry("open", open_df.withColumn("unsent", ~has_fired))


@dataclass(frozen=True, kw_only=True)
class OrderedFeedWindows(MicroBatchJob):
    """Aggregate windows over a feed expected in event-time order, and count dropped late rows.

    A window closes as soon as any row passes its end. Its row in `output`, a `KeyedTable`, keeps
    counting dropped rows after that. Rows without a timestamp are written to `rejects`.
    """

    feeds = ("control_readings",)
    keys = ("id", "window_start")

    output: str
    rejects: str | None = None
    size_s: int = pinned(10)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        df = batch.take_in(df, "seq", ts=F.col("ts"))
        batch.append(self.rejects, df.filter("ts IS NULL"))
        windowed_df = batch.cache(
            assign_windows(
                with_stream_high_water_mark(df, batch), "ts", TimeWindows(self.size_s)
            )
        )
        is_dropped = is_window_expired("mark", 0)
        aggs = {
            "n_kept": folds.count(~is_dropped),
            "n_dropped": folds.count(is_dropped),
            "vc_sum": folds.total(F.when(~is_dropped, F.col("vc"))),
        }
        batch.fold_into(self.output, self.keys, windowed_df, aggs)


@dataclass(frozen=True, kw_only=True)
class ParityWindows(LineJob):
    """Count events from two sources per window, using the slower source's watermark unless it is idle.

    Each event is an epoch second whose parity identifies its source. A window is written to
    `output`, a `KeyedTable`, when it closes. Events dropped after that still update its row.
    """

    feeds = ("number_lines",)
    holds_back = True
    order = "seq"
    keys = ("parity", "window_start")

    size_s: int = pinned(10)
    lateness_s: int = pinned(5)
    idle_ms: int = 5000

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return parse_numbers(lines_df)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        events_df = self._with_progress(
            df.withColumn("parity", F.expr("pmod(num, 2)")), batch
        )
        batch.raise_marks(events_df, progress="progress")
        windowed_df = assign_windows(
            with_stream_high_water_mark(events_df, batch, "progress"),
            "num",
            TimeWindows(self.size_s),
        )
        status_col = status(0, self.lateness_s)
        count_aggs = {
            f"n_{name}": folds.count(status_col == name)
            for name in (ON_TIME, LATE, DROPPED)
        }
        counts_df = totals(
            windowed_df,
            ["parity", *WINDOW_BOUND_COLUMNS],
            [],
            count_aggs,
            batch.carried("open"),
        )
        is_closed = is_window_expired(batch.mark("progress"), self.lateness_s)
        closed_df = batch.hold_until("open", counts_df, is_closed)
        sum_aggs = {name: folds.total(name) for name in count_aggs}
        batch.fold_into(self.output, self.keys, closed_df, sum_aggs)

    def _with_progress(self, events_df: DataFrame, batch: MicroBatch) -> DataFrame:
        arrival_ms = F.unix_millis("arrival_time")
        source_aggs = source_folds("parity", [0, 1], "num", arrival_ms)
        state_df = batch.carried("senders")
        batch.carry("senders", totals(events_df, [], ["seq"], source_aggs, state_df))
        progress = min_active_source_time(2, arrival_ms, self.idle_ms).alias("progress")
        running_df = add_running_aggregates(
            events_df, [], ["seq"], source_aggs, state_df
        )
        return batch.cache(running_df.select("seq", "parity", "num", progress))
