"""Convert between Arrow record batches and Python rows within a task."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096

Schema = StructType | str

_record_types: dict[tuple[str, ...], type] = {}


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: Schema
) -> DataFrame:
    """Call `func` once per partition to map an iterator of named tuples to tuples matching `schema`.

    Rows are processed one batch at a time, so memory use does not grow with partition size.
    """
    return map_batches(
        df,
        lambda batches: func(chain.from_iterable(map(named_tuples, batches))),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: Schema,
) -> DataFrame:
    """Call `func(key, rows)` for each group, with rows sorted by `order` and projected to `columns`.

    Spark does the sorting, and groups are never materialised in memory.
    """

    def iter_keyed_rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        key_values = zip(*(python_values(batch[key]) for key in keys))
        return zip(key_values, named_tuples(batch.select(columns)))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(
            chain.from_iterable(map(iter_keyed_rows, batches)), itemgetter(0)
        ):
            yield from func(key, map(itemgetter(1), group))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, process_groups, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: Schema,
) -> DataFrame:
    """Call `func` once per partition to map its Arrow batches to tuples matching `schema`."""
    spark_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(func(batches), _ROWS_PER_BATCH):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def record_type(field_names: Sequence[str]) -> type:
    """Return the named tuple class for these fields, cached because it is slow to create."""
    if (key := tuple(field_names)) not in _record_types:
        _record_types[key] = namedtuple("Record", field_names, rename=True)
    return _record_types[key]


def named_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return map(
        record_type(batch.schema.names)._make, zip(*map(python_values, batch.columns))
    )


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Common types use NumPy, which is several times faster."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()
