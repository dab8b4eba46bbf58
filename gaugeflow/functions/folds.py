"""Mergeable aggregates, whose partial results are combined the same way as input rows.

For example, summing partial sums gives the total, and the last of the partial last values is the
overall last. A single row can therefore summarize any range of rows, such as an earlier chunk of
a hot key or all previous micro-batches of a stream.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A per-row input expression and the functions that aggregate it.

    `in_order` aggregates over an ordered window frame. `by_position` aggregates in a `groupBy` and
    also receives each row's position. `in_python` reduces an ordered list of values, for streaming
    state where neither Spark expression can run.
    """

    value: Column
    in_order: Callable[[Column], Column]
    by_position: Callable[[Column, Column], Column]
    in_python: Callable[[list], Any]


Folds = Mapping[str, Fold]


def total(value: Column | str) -> Fold:
    """Sum the non-null values. The result is null if there are none."""
    return _make_unordered_fold(value, F.sum, sum)


def count(condition: Column | None = None) -> Fold:
    """Count all rows, or only those matching `condition`."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def lowest(value: Column | str) -> Fold:
    return _make_unordered_fold(value, F.min, lambda values: min(values, key=_sort_key))


def highest(value: Column | str) -> Fold:
    return _make_unordered_fold(value, F.max, lambda values: max(values, key=_sort_key))


def sorted_list(value: Column | str) -> Fold:
    """Collect all values into a sorted array, which grows with the group size."""
    return _make_unordered_fold(
        F.array(value),
        lambda lists: F.sort_array(F.flatten(F.collect_list(lists))),
        lambda lists: sorted(chain(*lists), key=_sort_key),
    )


def first(value: Column | str) -> Fold:
    """Take the value of the earliest row, even if it is null."""
    return Fold(_to_column(value), F.first, F.min_by, itemgetter(0))


def last(value: Column | str) -> Fold:
    """Take the value of the latest row, even if it is null."""
    return Fold(_to_column(value), F.last, F.max_by, itemgetter(-1))


def last_known(value: Column | str) -> Fold:
    """Take the latest non-null value."""
    return Fold(
        _to_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda values, position: F.max_by(values, F.when(values.isNotNull(), position)),
        _skip_nulls(itemgetter(-1)),
    )


def count_and_sum(value: str = "vc") -> Folds:
    """Return the standard aggregates for readings: the row count `n` and `<value>_sum`."""
    return {"n": count(), f"{value}_sum": total(value)}


def _make_unordered_fold(
    value: Column | str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[list], Any],
) -> Fold:
    def by_position(values: Column, _position: Column) -> Column:
        return aggregate(values)

    return Fold(_to_column(value), aggregate, by_position, _skip_nulls(combine))


def _skip_nulls(combine: Callable[[list], Any]) -> Callable[[list], Any]:
    def combine_non_null(values: list) -> Any:
        non_null = [value for value in values if value is not None]
        return combine(non_null) if non_null else None

    return combine_non_null


def _sort_key(value: Any) -> tuple:
    """Match Spark's sort order: nulls first, NaN last, structs and arrays element by element."""
    if isinstance(value, dict | list):
        return 1, [
            _sort_key(item)
            for item in (value.values() if type(value) is dict else value)
        ]
    return (0,) if value is None else (2,) if value != value else (1, value)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
