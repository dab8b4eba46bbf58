"""Apply a user-defined stateful Python function to each key's rows in order."""

import heapq
import json
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count, starmap
from operator import itemgetter
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from gaugeflow.operators.pieces import PIECE, Pieces
from gaugeflow.operators.python_rows import (
    Schema,
    as_struct,
    map_batches,
    map_groups,
    python_values,
    record_type,
)

_START_STATE = "_start"
_KEY_GROUP = "_key_group"
# State is looked up by key group, so changing this number invalidates existing checkpoints.
_KEY_GROUPS = 4096
_BATCHES_PER_SORT = 10
_ROWS_PER_PAGE = 500
_ROWS_PER_OUTPUT = 10_000


class Shortcut(NamedTuple):
    """Functions to summarise a range of rows without its initial state, then fast-forward over it.

    `summarise(rows)` returns a small, picklable summary. `skip(state, summary)` returns the state
    after those rows and the number of tuples they would emit.
    """

    summarise: Callable[[Iterator[tuple]], Any]
    skip: Callable[[Any, Any], tuple[Any, int]]


@dataclass(frozen=True)
class Process:
    """A stateful computation applied to each key.

    `step(state, row)` returns the key's next state and the tuples to emit, which match `schema`.
    Every key starts from its own copy of `initial`. States must be picklable.
    """

    initial: Any
    step: Callable[[Any, tuple], tuple[Any, Iterable[tuple]]]
    schema: Schema
    shortcut: Shortcut | None = None


class _ProcessRunner:
    """Runs a process over consecutive rows of a key, tracking its state and output count."""

    def __init__(self, process: Process, progress: bytes | None = None):
        self._state, self._emitted = pickle.loads(
            progress or pickle.dumps((process.initial, 0))
        )
        self._process = process

    def over(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        step = self._process.step
        for row in rows:
            self._state, results = step(self._state, row)
            for result in results:
                self._emitted += 1
                yield *result, self._emitted

    def skip(self, summary: Any) -> None:
        self._state, num_emitted = self._process.shortcut.skip(self._state, summary)
        self._emitted += num_emitted

    @property
    def progress(self) -> bytes:
        return pickle.dumps((self._state, self._emitted))


def process_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], process: Process
) -> DataFrame:
    """Return the output of `process`, with `output_no` numbering each key's tuples from 1.

    A key's rows stream through one task. If the process has a `shortcut`, hot keys in a batch input
    are instead split into pieces that run in parallel, in two passes regardless of the piece count.

    On a stream, state is kept in Spark's RocksDB state store. A micro-batch fails if a row's
    `order` is null, or not greater than that of its key's rows in earlier micro-batches.
    """
    schema = StructType(list(as_struct(process.schema))).add("output_no", "long")
    if rows.isStreaming:
        return _process_stream(rows, keys, order, process, schema)
    if process.shortcut and (pieces := Pieces(rows, keys, order)).any_cut:
        return _process_pieces(rows, pieces, process, schema)
    return map_groups(
        rows,
        keys,
        order,
        rows.columns,
        lambda _, r: _ProcessRunner(process).over(r),
        schema,
    )


def _process_pieces(
    rows: DataFrame, pieces: Pieces, process: Process, schema: StructType
) -> DataFrame:
    """Summarise each piece, derive its initial state from the preceding summaries, then run it."""
    columns = rows.columns
    piece_key = [*pieces.keys, PIECE]

    def summarise_piece(piece: tuple, piece_rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *piece, pickle.dumps(process.shortcut.summarise(piece_rows))

    def propagate_state(key: tuple, summaries: Iterator[tuple]) -> Iterator[tuple]:
        runner = _ProcessRunner(process)
        for piece, summary in summaries:
            yield *key, piece, runner.progress
            runner.skip(pickle.loads(summary))

    def compute_start_states(hot_df: DataFrame) -> DataFrame:
        state_schema = StructType([hot_df.schema[name] for name in piece_key]).add(
            _START_STATE, "binary"
        )
        summaries = map_groups(
            hot_df, piece_key, pieces.order, columns, summarise_piece, state_schema
        )
        return map_groups(
            summaries,
            pieces.keys,
            [PIECE],
            [PIECE, _START_STATE],
            propagate_state,
            state_schema,
        )

    def run_piece(_piece: tuple, entries: Iterator[tuple]) -> Iterator[tuple]:
        first = next(entries)
        entries = entries if first[-1] else chain([first], entries)
        return _ProcessRunner(process, first[-1]).over(
            record_cls._make(entry[:-1]) for entry in entries
        )

    record_cls = record_type(columns)
    entries = pieces.with_summaries(rows, compute_start_states)
    return map_groups(
        entries, piece_key, pieces.order, [*columns, _START_STATE], run_piece, schema
    )


class _InOrder(StatefulProcessor):
    """Runs a process in row order over a key group's pages for one micro-batch.

    The pages come from `_pack_sorted_pages` and may arrive in any order.
    """

    def __init__(
        self,
        process: Process,
        columns: list[str],
        order: Sequence[str],
        output_cols: list[str],
    ):
        self._process = process
        self._columns = columns
        self._outputs = output_cols
        self._order_fields = [columns.index(name) for name in order]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._progress = handle.getMapState("progress", "key string", "progress binary")
        self._parked = handle.getMapState("pages", "run int, start int", "page binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        output_rows = chain.from_iterable(starmap(self._walk_key, self._merged(rows)))
        for batch in batched(output_rows, _ROWS_PER_OUTPUT):
            yield pd.DataFrame(batch, columns=self._outputs, dtype=object)

    def _walk_key(self, key: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        saved_state = self._progress.getValue((key,))
        progress, last_position = (
            pickle.loads(saved_state[0]) if saved_state else (None, None)
        )
        runner, current_row = _ProcessRunner(self._process, progress), next(rows)
        if last_position and (position := self._position(current_row)) <= last_position:
            raise ValueError(
                f"rows must land in order, but {position} follows {last_position}"
            )

        def iter_records() -> Iterator[tuple]:
            nonlocal current_row
            for current_row in map(
                record_type(self._columns)._make, chain([current_row], rows)
            ):
                yield current_row

        yield from runner.over(iter_records())
        self._progress.updateValue(
            (key,), (pickle.dumps((runner.progress, self._position(current_row))),)
        )

    def _position(self, row: tuple) -> list:
        return [row[index] for index in self._order_fields]

    def _merged(
        self, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[tuple[str, Iterator[tuple]]]:
        """Yield each key with a k-way merge of its sorted runs, loading one page per run at a time.

        Pages from all chunks but the last are spilled to the state store until they are needed.
        """
        runs_by_key = defaultdict(lambda: defaultdict(list))
        page_buffer = {}
        for chunk in chunks:
            for page_id, page in page_buffer.items():
                self._parked.updateValue(page_id, (page,))
            page_buffer.clear()
            for _group, key, run_id, offset, page in chunk.to_numpy().tolist():
                runs_by_key[key][run_id].append(offset)
                page_buffer[run_id, offset] = page

        def read_run(run_id: int, offsets: list[int]) -> Iterator[tuple]:
            for offset in sorted(offsets):
                yield from pickle.loads(
                    page_buffer.pop((run_id, offset), None)
                    or self._unpark((run_id, offset))
                )

        sort_key = itemgetter(*self._order_fields)
        for key, runs in runs_by_key.items():
            yield key, heapq.merge(*starmap(read_run, runs.items()), key=sort_key)

    def _unpark(self, place: tuple[int, int]) -> bytes:
        (page,) = self._parked.getValue(place)
        self._parked.removeKey(place)
        return page


def _pack_sorted_pages(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each key's rows into runs and split them into pickled pages tagged with the key group.

    Each group is packed by a single task, so run IDs are unique within a group.
    """
    key_indices = [rows.columns.index(name) for name in keys]
    get_key = itemgetter(*key_indices)
    sort_key = itemgetter(*map(rows.columns.index, order))
    utc_schema = to_arrow_schema(rows.schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        run_ids = count()
        for chunk in batched(batches, _BATCHES_PER_SORT):
            runs = defaultdict(list)
            for batch in chunk:
                if any(batch[name].null_count for name in order):
                    raise ValueError(
                        f"the order of the rows, {order}, must not be null"
                    )
                columns = map(
                    python_values,
                    batch.select(utc_schema.names).cast(utc_schema).columns,
                )
                for group, row in zip(python_values(batch[_KEY_GROUP]), zip(*columns)):
                    # Use the key's repr, because arrays and structs are not hashable.
                    runs[group, repr(get_key(row))].append(row)
            for ((group, _), run), run_id in zip(runs.items(), run_ids):
                run.sort(key=sort_key)
                key = _serialise_state_key(run[0][index] for index in key_indices)
                for offset in range(0, len(run), _ROWS_PER_PAGE):
                    page = pickle.dumps(run[offset : offset + _ROWS_PER_PAGE])
                    yield group, key, run_id, offset, page

    grouped_df = rows.withColumn(
        _KEY_GROUP, F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS))
    )
    schema = "key_group int, key string, run int, start int, page binary"
    return map_batches(grouped_df.repartition(_KEY_GROUP), pack_batches, schema)


def _serialise_state_key(values: Iterable) -> str:
    """Serialise key values to a JSON state store key, normalising -0.0 to 0.0."""
    return json.dumps(
        [v + 0.0 if isinstance(v, float) else v for v in values], default=str
    )


def _process_stream(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    process: Process,
    schema: StructType,
) -> DataFrame:
    # Spark's pandas overhead is milliseconds per group, and its per-row cost exceeds that of most
    # processes. Batch keys into groups and rows into pages to amortise both.
    grouped_pages = _pack_sorted_pages(rows, keys, order).groupBy("key_group")
    processor = _InOrder(process, rows.columns, order, schema.names)
    return grouped_pages.transformWithStateInPandas(processor, schema, "append", "none")
