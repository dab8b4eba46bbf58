"""Apply user-defined Python functions to rows and groups when column expressions are not enough.

Rows are passed as named tuples of plain Python values, with `None` for null. Select only the
columns the function needs. Spark may retry tasks, so user code must be idempotent.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.python_rows import (
    Schema,
    as_struct,
    map_groups,
    map_rows,
    python_values,
)

_MAX_OPEN_ACCUMULATORS = 100_000


def map_with_lifecycle(
    value_col: Column | str,
    *,
    set_up: Callable[[int], Any],
    apply: Callable[[Any, Any], Any],
    clean_up: Callable[[Any], None],
    result_type: str,
) -> Column:
    """Return a column of `apply(resource, value)`, for UDFs that need a model, connection or similar.

    Each task calls `set_up(partition_id)` once to acquire its resource and `clean_up(resource)`
    once at the end, even on failure. Supports batch and streaming input.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resource = set_up(TaskContext.get().partitionId())
        try:
            for batch in batches:
                results = [apply(resource, value) for value in python_values(batch)]
                yield pa.array(results, arrow_type)
        finally:
            clean_up(resource)

    # Marked as non-deterministic so that Catalyst never evaluates it twice.
    return F.arrow_udf(run, spark_type).asNondeterministic()(value_col)


def flat_map(
    df: DataFrame,
    func: Callable[[tuple], Iterable[tuple]],
    schema: Schema,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace each row with the tuples yielded by `func(row)`. Supports batch and streaming input.

    The result has the `keep` columns, `pos` (each tuple's 0-based index within its input row) and
    the `schema` columns. For multiple outputs, yield a tag and use `transforms.split_by_tag`.
    """
    keep_indices = [df.columns.index(name) for name in keep]

    def expand_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            for position, result in enumerate(func(row)):
                yield *[row[index] for index in keep_indices], position, *result

    return map_rows(df, expand_partition, _extend_schema(df, keep, "pos int", schema))


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregate. It must be order-independent and use picklable accumulators."""

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str


def aggregate_with(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregator: Aggregator,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `value_col` per group into a row count `n`, a pickled `accumulator` and a `result`.

    Each task does a map-side partial aggregation. Only accumulators are shuffled and merged, so a
    hot key costs no more than any other. To aggregate per window, call `assign_windows` first.
    `state_df` is a previous result to merge in.
    """
    num_keys = len(keys)

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        groups: dict[tuple, tuple[int, Any]] = {}

        def flush() -> Iterator[tuple]:
            while groups:
                key, (count, accumulator) = groups.popitem()
                yield *key, count, pickle.dumps(accumulator)

        for row in rows:
            key = row[:num_keys]
            count, accumulator = groups.get(key) or (0, aggregator.start())
            groups[key] = count + 1, aggregator.add(accumulator, row[num_keys])
            if len(groups) >= _MAX_OPEN_ACCUMULATORS:
                yield from flush()
        yield from flush()

    def merge_partials(key: tuple, partials: Iterator[tuple]) -> Iterator[tuple]:
        first = next(partials)
        count = first.n
        accumulator = pickle.loads(first.accumulator)
        for partial in partials:
            count += partial.n
            accumulator = aggregator.merge(
                accumulator, pickle.loads(partial.accumulator)
            )
        yield *key, count, pickle.dumps(accumulator), aggregator.finish(accumulator)

    partial_schema = "n bigint, accumulator binary"
    partials_df = map_rows(
        df.select(*keys, value_col),
        aggregate_partition,
        _extend_schema(df, keys, partial_schema),
    )
    schema = _extend_schema(
        df, keys, partial_schema, f"result {aggregator.result_type}"
    )
    return map_groups(
        union_optional(partials_df, state_df),
        keys,
        [],
        ["n", "accumulator"],
        merge_partials,
        schema,
    )


def _extend_schema(
    df: DataFrame, columns: Sequence[str], *schemas: Schema
) -> StructType:
    extra_fields = [field for schema in schemas for field in as_struct(schema)]
    return StructType([*(df.schema[name] for name in columns), *extra_fields])
