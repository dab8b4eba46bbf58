"""Non-expiring keyed state in Spark's state store, for jobs that emit a result per input row.

The state store processes each key in a single task, so raw rows bypass it. A separate branch of the
query pre-aggregates them within each partition and updates the state of only the affected keys.
The prior state is unioned with the input rows, and the batch operators resume from it, processing
hot keys in parallel.
"""

import pickle
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType

from gaugeflow.functions.folds import Folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.parsing import select_valid_rows
from gaugeflow.operators.python_rows import map_rows
from gaugeflow.operators.scan import add_running_aggregates
from gaugeflow.streaming.job import MicroBatchJob, ReadingsJob
from gaugeflow.streaming.micro_batch import MicroBatch

_STORED = "_stored"
_COMPACTION_BATCH_ROWS = 100_000

CompactFn = Callable[[list[tuple]], list[tuple]]
"""Reduces one key's rows (unordered, without the key columns) to a few equivalent rows."""


def emit_prior_rows(
    rows: DataFrame, keys: Sequence[str], compact: CompactFn
) -> DataFrame:
    """For each key in a micro-batch, emit its compacted rows from all previous micro-batches."""
    value_cols = [name for name in rows.columns if name not in keys]
    schema = rows.select(*keys, *value_cols).schema
    num_keys = len(keys)

    def compact_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(partition_rows, _COMPACTION_BATCH_ROWS):
            groups = defaultdict(list)
            for row in chunk:
                groups[row[: 1 + num_keys]].append(row[1 + num_keys :])
            for (key_json, *key), group in groups.items():
                yield key_json, pickle.dumps((key, compact(group)))

    def update_state(
        _group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ):
        prior_rows = state_rows = pickle.loads(state.get[0]) if state.exists else []
        for chunk in chunks:
            (key, *_), partials = zip(*map(pickle.loads, chunk["part"]))
            state_rows = compact([*state_rows, *chain.from_iterable(partials)])
        state.update((pickle.dumps(state_rows),))
        if prior_rows:
            output_rows = [(*key, *row) for row in prior_rows]
            yield pd.DataFrame(output_rows, columns=schema.names, dtype=object)

    # Serialize the key as JSON and as a pickle, because pandas would round 64-bit integers.
    keyed_df = rows.select(F.to_json(F.struct(*keys)), *keys, *value_cols)
    partials_df = map_rows(keyed_df, compact_partition, "name string, part binary")
    return partials_df.groupBy("name").applyInPandasWithState(
        update_state, schema, "kept binary", "update", GroupStateTimeout.NoTimeout
    )


def stored_folds(
    rows: DataFrame, keys: Sequence[str], order: str, folds: Folds
) -> DataFrame:
    """Build the stateful branch for `resume_running_aggregates`. Integer sums avoid Python UDFs."""
    if _are_integer_sums(rows, folds):
        terms = _select_sum_terms(rows, keys, folds)
        return terms.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in terms.columns[len(keys) :])
        )
    combiners = [max, *(fold.in_python for fold in folds.values())]

    def compact(group: list[tuple]) -> list[tuple]:
        columns = zip(*sorted(group, key=lambda row: row[0]))
        return [
            tuple(combine(list(column)) for combine, column in zip(combiners, columns))
        ]

    # Sums can overflow their input type, so cast each input to its aggregate's result type.
    types = rows.select(*(fold.in_order(fold.value) for fold in folds.values())).schema
    values = (
        f.value.cast(t.dataType).alias(name)
        for (name, f), t in zip(folds.items(), types)
    )
    agg_inputs = rows.select(*keys, F.col(order).alias("_position"), *values)
    return emit_prior_rows(agg_inputs, keys, compact).drop("_position")


def resume_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    state: DataFrame | None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates to a micro-batch, resuming from the state `stored_folds` emitted."""
    if state is not None and _are_integer_sums(rows, folds):
        # A streaming aggregate emits updated totals; subtract this micro-batch to get prior totals.
        terms = _select_sum_terms(rows, keys, folds)
        negated = terms.withColumns(
            {name: -F.col(name) for name in terms.columns[len(keys) :]}
        )
        prior = (
            F.when(F.sum(f"_known_{name}") > 0, F.sum(name)).alias(name)
            for name in folds
        )
        state = state.unionByName(negated).groupBy(*keys).agg(*prior)
    return add_running_aggregates(rows, keys, order, folds, state, row_count)


def union_with_state(
    rows: DataFrame, state_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union a stream with the state `state_fn` emits. Batch DataFrames are returned unchanged."""
    if not rows.isStreaming:
        return rows
    return union_optional(rows, state_fn(rows).select(F.struct("*").alias(_STORED)))


def split_rows_and_state(combined: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split a micro-batch from `union_with_state` into input rows and state rows."""
    if _STORED not in combined.columns:
        return combined, None
    state = combined.where(F.isnotnull(_STORED)).select(f"{_STORED}.*")
    return combined.where(F.isnull(_STORED)).drop(_STORED), state


@dataclass(frozen=True, kw_only=True)
class SensorHistoryJob(ReadingsJob):
    """Base class for jobs whose output for a reading depends on its sensor's full history."""

    output_mode = "update"
    order = "seq"

    @abstractmethod
    def store(self, readings: DataFrame) -> DataFrame:
        """Build the stateful branch of the query."""

    @abstractmethod
    def answer(
        self, rows: DataFrame, state: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        """Return the rows to append for a micro-batch, given the state emitted by `store`."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        return union_with_state(
            super().prepare(rows), lambda parsed: self.store(select_valid_rows(parsed))
        )

    def step(self, rows: DataFrame, batch: MicroBatch) -> None:
        parsed, state = split_rows_and_state(rows)
        batch.append(
            self.output, self.answer(self.valid_rows(parsed, batch), state, batch)
        )


@dataclass(frozen=True, kw_only=True)
class KeyedRunningAggregates(MicroBatchJob):
    """Append each typed row with running `aggregates`, grouped by `keys` and ordered by `order`.

    Each key's rows must arrive in that order.
    """

    output_mode = "update"

    output: str
    keys: tuple[str, ...]
    order: str
    aggregates: Folds

    def prepare(self, rows: DataFrame) -> DataFrame:
        state_fn = partial(
            stored_folds, keys=self.keys, order=self.order, folds=self.aggregates
        )
        return union_with_state(rows, state_fn)

    def step(self, rows: DataFrame, batch: MicroBatch) -> None:
        rows, state = split_rows_and_state(rows)
        result = resume_running_aggregates(
            rows, self.keys, [self.order], self.aggregates, state
        )
        batch.append(self.output, result)


def _are_integer_sums(rows: DataFrame, folds: Folds) -> bool:
    fields = rows.select(*(fold.value for fold in folds.values())).schema
    are_sums = all(fold.in_order is F.sum for fold in folds.values())
    return are_sums and all(
        isinstance(field.dataType, IntegralType) for field in fields
    )


def _select_sum_terms(rows: DataFrame, keys: Sequence[str], folds: Folds) -> DataFrame:
    """Select each row's sum terms with non-null flags, since a sum of only nulls must stay null."""
    terms = (fold.value.cast("bigint").alias(name) for name, fold in folds.items())
    non_null = (
        f.value.isNotNull().cast("bigint").alias(f"_known_{n}")
        for n, f in folds.items()
    )
    return rows.select(*keys, *terms, *non_null)
