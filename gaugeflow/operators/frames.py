"""Small DataFrame helpers that several operators share."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it.
    It cannot push a filter below the generator that produces the filtered columns.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def array_literal(json_items: Sequence[str], item_type: DataType) -> Column:
    """Build a constant array from a single JSON literal, avoiding a JVM call per item."""
    return F.from_json(F.lit(f"[{','.join(json_items)}]"), ArrayType(item_type))


def with_bucket_index(
    rows: DataFrame, output_col: str, bounds: Mapping[str, Column], num_bounds: int
) -> DataFrame:
    """Add each row's bucket index: how many of `num_bounds` sorted bounds are at or below it.

    `bounds` maps each column, in comparison order, to its array of boundary values. This is a
    binary search with one projection per iteration. It stays in generated code, where plain arrays
    are several times faster than an array of structs.
    """
    arrays = {f"_bounds{index}": values for index, values in enumerate(bounds.values())}
    rows = rows.withColumns({**arrays, "_below": F.lit(0)})
    for stride in (1 << power for power in reversed(range(num_bounds.bit_length()))):
        pairs = [
            (f"get({a}, _below + {stride - 1})", f"`{c}`")
            for a, c in zip(arrays, bounds)
        ]
        rows = rows.withColumn(
            "_below",
            F.expr(f"_below + IF({_build_lexicographic_le(pairs)}, {stride}, 0)"),
        )
    return with_pushdown_barrier(rows, **{output_col: F.col("_below")}).drop(
        *arrays, "_below"
    )


def _build_lexicographic_le(pairs: Sequence[tuple[str, str]]) -> str:
    (bound, value), *rest = pairs
    if not rest:
        return f"{bound} <= {value}"
    return f"IF({bound} = {value}, {_build_lexicographic_le(rest)}, {bound} < {value})"


def sorted_sample(rows: DataFrame, row_count: int, size: int) -> DataFrame:
    """Sample about `size` of the `row_count` rows (at most twice that), sorted by all columns."""
    fraction = min(1.0, size / max(1, row_count))
    return rows.sample(fraction, seed=0).orderBy(*rows.columns).limit(2 * size)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match `keys_df` on all of its columns, using null-safe equality."""
    return _null_safe_join(rows, keys_df, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in `keys_df`: the complement of `semi_join`."""
    return _null_safe_join(rows, keys_df, "left_anti")


def _null_safe_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    right = keys_df.distinct().toDF(*(f"_other_{name}" for name in keys_df.columns))
    return rows.join(
        right, [F.equal_null(name, f"_other_{name}") for name in keys_df.columns], how
    )


def union_optional(rows: DataFrame, other: DataFrame | None) -> DataFrame:
    """Union `rows` by name with `other`, if given, filling missing columns with null."""
    return rows if other is None else rows.unionByName(other, allowMissingColumns=True)
