"""Ingestion jobs that number text lines, parse them into readings, and deduplicate the readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.parsing import require_valid
from gaugeflow.operators.quality import (
    READING_CONTENT,
    drop_resends,
    previous_copy_folds,
)
from gaugeflow.operators.scan import add_running_aggregates, totals
from gaugeflow.streaming.alignment import with_clock
from gaugeflow.streaming.job import LineJob, MicroBatchJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class ReceiveLines(MicroBatchJob):
    """Assign sequence numbers to lines of incoming text files, producing a feed for downstream jobs.

    Input comes from `sources.text_files.stream_lines`. `seq` starts at 1, ordered by modification
    time, file name and position in the file. `arrival_time` is the file's modification time.
    """

    feeds = ("text_files",)

    output: str

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        # Lines are consecutive within a file split, so only the splits need to be sorted.
        split_keys = ["arrival_time", "file", "split_start"]
        lines_df = df.withColumn("place", F.monotonically_increasing_id())
        split_aggs = {"n": folds.count(), "last_place": folds.highest("place")}
        splits_df = batch.cache(totals(lines_df, split_keys, [], split_aggs))
        seq_aggs = {"last_seq": folds.total("n")}
        state_df = batch.carried("received")
        joined_df = lines_df.join(
            add_running_aggregates(splits_df, [], split_keys, seq_aggs, state_df),
            split_keys,
        )
        seq_expr = "last_seq - (last_place - place) AS seq"
        batch.append(
            self.output, joined_df.selectExpr(seq_expr, "line", "arrival_time")
        )
        batch.carry("received", totals(splits_df, [], [], seq_aggs, state_df))


@dataclass(frozen=True, kw_only=True)
class IngestReadings(LineJob):
    """Parse `id,ts,vc` lines into a typed table, and quarantine invalid lines with a reason.

    With `strict`, an invalid line fails the job before any of its micro-batch is written.
    """

    strict: bool = False

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        if self.strict:
            require_valid(df)
        super().step(df, batch)

    def on_valid(self, df: DataFrame, batch: MicroBatch) -> None:
        batch.append(self.output, df.select("seq", "id", "ts", "vc", "arrival_time"))


@dataclass(frozen=True, kw_only=True)
class DeduplicateReadings(MicroBatchJob):
    """Drop readings that duplicate one received less than `memory_ms` earlier.

    The `content` columns form the deduplication key. A reading's state expires once the feed's
    maximum arrival time has advanced by `memory_ms`.
    """

    feeds = ("readings",)

    output: str
    memory_ms: int = pinned(60_000)
    content: tuple[str, ...] = pinned(READING_CONTENT)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        df = with_clock(
            batch.take_in(df, "seq", clock=F.unix_millis("arrival_time")), batch
        )
        state_df = batch.carried("recent")
        deduplicated_df = drop_resends(df, self.memory_ms, state_df, self.content)
        batch.append(self.output, deduplicated_df.drop("clock_ms"))

        cutoff_ms = batch.mark("clock") - self.memory_ms
        unexpired_df = df.filter(F.col("clock_ms") > cutoff_ms)
        new_state_df = totals(
            unexpired_df, self.content, [], previous_copy_folds(), state_df
        )
        batch.carry("recent", new_state_df.filter(F.col("copy_ms") > cutoff_ms))
