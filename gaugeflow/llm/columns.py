"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeflow.session import SHUFFLE_PARTITIONS_KEY

_SLICE_BYTES = 1 << 20


def get_unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_own{suffix}") not in existing_names
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate `struct` once per row and add the given fields as top-level columns."""
    temp_column = get_unused_column_name(df)
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def with_lookup_fields(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    build_struct: Callable[[Column], Column],
    field_names: Sequence[str],
) -> DataFrame:
    """Left join `lookup_df` and add the given fields of the struct returned by `build_struct`.

    `keys` maps each join key column of `lookup_df` to an expression on `df`. `build_struct`
    receives the matched lookup row as a struct, or null if there is no match.
    """
    temp_column = get_unused_column_name(df)
    lookup_struct_df = lookup_df.select(F.struct("*").alias(temp_column))
    join_conditions = [
        value == F.col(temp_column)[name] for name, value in keys.items()
    ]
    return with_struct_fields(
        df.join(lookup_struct_df, join_conditions, "left"),
        build_struct(F.col(temp_column)),
        field_names,
    ).drop(temp_column)


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the key that identifies and orders documents: id `doc` and tiebreaker hash `tie`."""
    return {"doc": F.col(id_column).cast("bigint"), "tie": F.hash(text_column)}


def salt(df: DataFrame, hash_column: Column | str) -> Column:
    """Return a join salt that distributes a hot key's rows across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return F.pmod(F.xxhash64(hash_column), F.lit(num_partitions))


def utf8_bytes(text_column: str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def apply_row_udf(row_fn: Callable, result_type: str, *columns: Column) -> Column:
    """Apply `row_fn` to each row of `columns`. Arrays are passed as NumPy arrays."""
    return apply_row_udf_with_setup(lambda: row_fn, result_type, *columns)


def apply_row_udf_with_setup(
    make_row_fn: Callable[[], Callable], result_type: str, *columns: Column
) -> Column:
    """Like `apply_row_udf`, but call `make_row_fn` once per task to create the row function.

    Only about 1 MB of rows is converted to Python objects at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(1, batch.nbytes))
            for offset in range(0, len(batch), rows_per_slice):
                fields = batch.slice(offset, rows_per_slice).flatten()
                values = (field.to_numpy(zero_copy_only=False) for field in fields)
                yield pa.array(list(map(row_fn, *values)), arrow_type)

    # Mark as nondeterministic so Catalyst does not inline the UDF into a filter and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(F.struct(*columns))
