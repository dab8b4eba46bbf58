"""Jobs that apply user-defined stateful processing per key, with or without timers."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaugeflow.functions import folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.keyed_process import Process, process_by_key
from gaugeflow.operators.python_rows import Schema, as_struct, map_groups, record_type
from gaugeflow.operators.scan import add_preceding_aggregates
from gaugeflow.session import ROCKSDB_STATE_STORE_CONF
from gaugeflow.streaming.job import MicroBatchJob, StreamJob, pinned
from gaugeflow.streaming.micro_batch import MicroBatch

ARRIVAL, EVENT = "arrival", "event"


@dataclass(frozen=True, kw_only=True)
class ProcessByKey(StreamJob):
    """Apply the user-defined `process` to each key's rows, sorted by `order`, and append its output.

    Each key's rows must arrive in that order, or the job fails without committing the micro-batch.
    Within a micro-batch, all rows for a key stream through a single task. To backfill a hot key,
    use `process_by_key` on the table instead.
    """

    feeds = ("readings",)
    required_settings = ROCKSDB_STATE_STORE_CONF

    output: str
    process: Process
    keys: tuple[str, ...] = pinned(("id",))
    order: tuple[str, ...] = ("seq",)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        output_df = process_by_key(df, self.keys, self.order, self.process)
        return output_df.writeStream.format("parquet").option("path", self.output)


class Timer(NamedTuple):
    """A deadline in epoch milliseconds on the `ARRIVAL` or `EVENT` clock."""

    clock: str
    deadline_ms: int


@dataclass
class KeyContext:
    """Mutable per-key context passed to the `on_row` callback.

    To register a timer, add it to `timers` with any picklable payload. To cancel it, remove it.
    """

    state: Any
    timers: dict[Timer, Any]
    arrival_ms: int | None
    """The arrival clock value at the key's latest row."""


class TimerContext(NamedTuple):
    """Context passed to the `on_timer` callback, with `state` as of the latest row for `key`.

    `timers` holds the key's pending timers on the clock that fired; the callback may add, update
    or remove them. Treat the state as read-only and pass data between timers in their payloads.
    This avoids race conditions between the two clocks.
    """

    key: tuple
    state: Any
    timers: dict[Timer, Any]


@dataclass(frozen=True)
class TimerProcessor:
    """User-defined callbacks that yield tuples matching `schema`.

    `on_row(context, row)` handles a row. `on_timer(context, timer, payload)` handles a timer;
    timers on the same clock fire in deadline order. The state is None for a key's first row, and
    is reset to None if the arrival clock has advanced by `lifetime_ms` since its previous row.
    """

    on_row: Callable[[KeyContext, tuple], Iterable[tuple]]
    on_timer: Callable[[TimerContext, Timer, Any], Iterable[tuple]]
    schema: Schema
    lifetime_ms: int


@dataclass(frozen=True, kw_only=True)
class ProcessWithTimers(MicroBatchJob):
    """Apply the user-defined `process` to each key's rows in `seq` order, and append its output.

    Both clocks are global and update on every row, so timers fire even for idle keys, and
    independently of micro-batch boundaries. `ARRIVAL` is the maximum arrival time and advances
    before a row is processed. `EVENT` is a watermark that lags the maximum `time_column` by just
    over `disorder_s` and advances afterwards. Pending timers are not flushed at the end of the
    feed. All rows for a key stream through a single task.
    """

    feeds = ("readings",)

    output: str
    process: TimerProcessor
    keys: tuple[str, ...] = pinned(("id",))
    time_column: str = pinned("ts")
    disorder_s: int = pinned(3)

    def step(self, df: DataFrame, batch: MicroBatch) -> None:
        time_cols = {
            "_arrival_ms": F.unix_millis("arrival_time"),
            "_time": F.col(self.time_column),
        }
        df = batch.take_in(df, "seq", **time_cols)
        max_aggs = {name: folds.highest(col) for name, col in time_cols.items()}
        clock_cols = {
            name: F.greatest(name, batch.mark_before(name)) for name in time_cols
        }
        clock_cols["_arrival_ms"] = F.greatest(
            clock_cols["_arrival_ms"], time_cols["_arrival_ms"]
        )
        clock_df = add_preceding_aggregates(
            df, [], ["seq"], max_aggs, row_count=batch.row_count
        )
        clock_df = clock_df.withColumns(
            {**clock_cols, "_context": F.lit(None).cast("binary")}
        )

        key_schema = StructType([df.schema[key] for key in self.keys])
        schema = key_schema.add("_context", "binary").add(
            "_emitted", as_struct(self.process.schema)
        )
        max_times = tuple(map(batch.reached, time_cols))
        runner = _KeyedTimerRunner(
            self.process, self.disorder_s, record_type(df.columns), max_times
        )
        input_df = union_optional(clock_df, batch.carried("contexts"))
        columns = clock_df.columns
        result_df = batch.cache(
            map_groups(input_df, self.keys, ["seq"], columns, runner, schema)
        )
        batch.append(
            self.output, result_df.filter("_context IS NULL").select("_emitted.*")
        )
        batch.carry(
            "contexts", result_df.filter("_context IS NOT NULL").drop("_emitted")
        )


@dataclass(frozen=True)
class _KeyedTimerRunner:
    """Process one key's rows and timers for a micro-batch.

    `reached` holds the feed's maximum arrival and event times at the end of the micro-batch.
    """

    process: TimerProcessor
    disorder_s: int
    record: type
    reached: tuple[int | None, int | None]

    def __call__(self, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        context = KeyContext(None, {}, None)
        for *row, arrival_ms, max_event_s, pickled_context in rows:
            if pickled_context is not None:
                state, timers, last_ms = pickle.loads(pickled_context)
                context = KeyContext(
                    state, {Timer(*t): payload for *t, payload in timers}, last_ms
                )
                continue
            yield from self._fire(key, context, arrival_ms, max_event_s)
            if self._has_expired(context, arrival_ms):
                context.state = None
            context.arrival_ms = arrival_ms
            for output_row in self.process.on_row(context, self.record._make(row)):
                yield *key, None, output_row

        yield from self._fire(key, context, *self.reached)
        if context.timers or not self._has_expired(context, self.reached[0]):
            timers = [(*timer, payload) for timer, payload in context.timers.items()]
            yield *key, pickle.dumps((context.state, timers, context.arrival_ms)), None

    def _fire(
        self, key: tuple, context: KeyContext, arrival_ms: int, max_event_s: int | None
    ) -> Iterator[tuple]:
        watermark_ms = (
            float("-inf")
            if max_event_s is None
            else (max_event_s - self.disorder_s) * 1000 - 1
        )
        now_ms = {ARRIVAL: arrival_ms, EVENT: watermark_ms}
        for clock in {
            t.clock for t in context.timers if t.deadline_ms <= now_ms[t.clock]
        }:
            pending = {
                t: context.timers.pop(t)
                for t in list(context.timers)
                if t.clock == clock
            }
            while pending and (timer := min(pending)).deadline_ms <= now_ms[clock]:
                timer_context = TimerContext(key, context.state, pending)
                for output_row in self.process.on_timer(
                    timer_context, timer, pending.pop(timer)
                ):
                    yield *key, None, output_row
                if any(t.clock != clock for t in pending):
                    raise ValueError(
                        "timer code can set timers only on the clock that fired"
                    )
            context.timers.update(pending)

    def _has_expired(self, context: KeyContext, arrival_ms: int) -> bool:
        return (
            context.state is None
            or arrival_ms - context.arrival_ms >= self.process.lifetime_ms
        )
