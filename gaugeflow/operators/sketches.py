"""Approximate aggregates using fixed-size, mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.clock import floor_to
from gaugeflow.operators.windows import TimeWindows, aggregate_windows


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return each group's non-null count `n` and an array of approximate `quantiles` at `percentiles`.

    Each quantile is an input value with a relative rank error of at most `rank_error`. Integers
    wider than 53 bits are rounded to the nearest double; `restore_exact_integers` recovers them.
    """
    # Merging sketches increases their error, so use several times the requested accuracy.
    accuracy = ceil(5 / rank_error)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(value_col, probabilities, accuracy).alias("quantiles"),
        )
    )


def restore_exact_integers(
    estimates_df: DataFrame, source_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Replace estimates that lost precision as doubles with a matching integer from `source_df`."""
    rounded = F.col(value_col).cast("double").alias("_rounded")
    large_values_df = source_df.filter(~F.col(value_col).between(-(2**53), 2**53))
    exact_df = large_values_df.groupBy(*keys, rounded).agg(
        F.min(value_col).alias("_real")
    )
    return (
        estimates_df.select("*", rounded)
        .join(exact_df, [*keys, "_rounded"], "left")
        .withColumn(value_col, F.coalesce("_real", value_col))
        .select(*estimates_df.columns)
    )


def estimate_distinct_per_window(
    df: DataFrame,
    epoch_seconds: Column | str,
    value_col: str,
    windows: TimeWindows,
    precision: int = 14,
) -> DataFrame:
    """Return each window's non-null count `n` and approximate distinct count `distinct_est`.

    Builds one HyperLogLog sketch per slide interval, then unions the sketches in each window. The
    relative standard error is `1.04 / sqrt(2 ** precision)`, 0.8% by default.
    """
    if windows.size_s % windows.step_s:
        raise ValueError("the size must be a multiple of the slide")
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), precision)
    slides_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(
            floor_to(epoch_seconds, windows.step_s, windows.offset_s).alias("slide")
        )
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return aggregate_windows(
        slides_df, [], "slide", windows, n=F.sum("n"), distinct_est=estimate
    )


def build_frequency_sketch(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return one row with the non-null count `total` and the heavy hitter `candidates`.

    A heavy hitter accounts for at least `1 / k` of the total. The sketch keeps about `10 * k`
    counters regardless of cardinality, including on streaming input.
    """
    candidates = F.expr(f"approx_top_k(`{value_col}`, {2 * k}, {10 * k})")
    non_null_df = df.filter(F.isnotnull(value_col))
    return non_null_df.agg(F.count("*").alias("total"), candidates.alias("candidates"))


def estimate_frequent_values(sketch_df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the values from `build_frequency_sketch` with an estimated count of at least `total / k`.

    `n_est` never underestimates, and overestimates by at most `0.35 * total / k`.
    """
    return sketch_df.select(
        F.inline("candidates").alias(value_col, "n_est"), "total"
    ).filter(f"n_est * {k} >= total")


def collect_hot_values(df: DataFrame, value_col: str, k: int) -> list:
    """Collect `estimate_frequent_values` for a batch DataFrame as a list of at most `2 * k` values."""
    frequent_df = estimate_frequent_values(
        build_frequency_sketch(df, value_col, k), value_col, k
    )
    return sorted(row[value_col] for row in frequent_df.collect())
