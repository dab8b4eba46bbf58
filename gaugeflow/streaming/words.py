"""Word counts over a feed of text lines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.lateness import is_window_expired
from gaugeflow.operators.ranking import rank_by_frequency
from gaugeflow.operators.scan import totals
from gaugeflow.operators.sketches import (
    build_frequency_sketch,
    estimate_frequent_values,
)
from gaugeflow.operators.windows import TimeWindows, assign_windows
from gaugeflow.operators.words import count_words, tokenize
from gaugeflow.streaming.job import MicroBatchJob, UpsertJob, pinned
from gaugeflow.streaming.keyed_state import (
    split_rows_and_state,
    union_with_state,
    resume_running_aggregates,
    stored_folds,
)
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class RunningWordCount(MicroBatchJob):
    """Append a word's running count each time it occurs."""

    feeds = ("text_lines",)
    output_mode = "update"

    output: str

    def prepare(self, lines: DataFrame) -> DataFrame:
        build_state = partial(
            stored_folds, keys=["word"], order="seq", folds={"n": folds.count()}
        )
        return union_with_state(tokenize(lines.select("seq", "line")), build_state)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        words, state_df = split_rows_and_state(df)
        words = batch.take_in(words, "seq")
        aggs = {"n": folds.count()}
        running_counts = resume_running_aggregates(
            words, ["word"], ["seq", "pos"], aggs, state_df, batch.row_count
        )
        batch.append(self.output, running_counts)


@dataclass(frozen=True, kw_only=True)
class WordTotals(UpsertJob):
    """Upsert each word's total count into a table."""

    feeds = ("text_lines",)
    keys = ("word",)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return count_words(lines)


@dataclass(frozen=True, kw_only=True)
class TrendingWords(MicroBatchJob):
    """Append the `top` most frequent words in each sliding arrival-time window once it closes.

    Lines must be ingested in arrival-time order, within a tolerance of `clock_slack_s`.
    """

    feeds = ("text_lines",)
    holds_back = True

    output: str
    size_s: int = pinned(10)
    slide_s: int = pinned(5)
    top: int = 2
    clock_slack_s: int = 0

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        lines = df.select("line", F.unix_seconds("arrival_time").alias("second"))
        batch.raise_marks(lines, clock="second")
        windowed_df = assign_windows(
            lines, "second", TimeWindows(self.size_s, self.slide_s)
        )
        words = tokenize(windowed_df).filter("word != ''")
        aggs = {"n": folds.count()}
        counts = totals(words, ["window_end", "word"], [], aggs, batch.carried("open"))
        is_closed = is_window_expired(batch.mark("clock"), self.clock_slack_s)
        final_counts = batch.hold_until("open", counts, is_closed)
        batch.append(self.output, rank_by_frequency(final_counts, "word", self.top))


@dataclass(frozen=True, kw_only=True)
class FrequentWords(MicroBatchJob):
    """After each micro-batch, append the heavy hitters at a frequency threshold of 1 / `one_in`.

    The only state is a single fixed-size sketch in Spark's state store.
    """

    feeds = ("text_lines",)
    output_mode = "complete"

    output: str
    one_in: int = pinned(1000)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return build_frequency_sketch(tokenize(lines), "word", self.one_in)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        batch.append(self.output, estimate_frequent_values(df, "word", self.one_in))
