"""Top-N values by frequency per window, and running top-k values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.pieces import PIECE, Pieces
from gaugeflow.operators.windows import TimeWindows, aggregate_windows


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rnk`.

    Spark applies the group limit before the shuffle, so even a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = df.withColumn("rnk", rank).filter(f"rnk <= {limit}")
    return ranked_df.withColumn("rnk", F.col("rnk").cast("bigint"))


def rank_by_frequency(counts_df: DataFrame, value_col: str, limit: int) -> DataFrame:
    """Rank values by their count `n` within each `window_end`, breaking ties by ascending value."""
    ranked_df = top_n_per_group(
        counts_df, ["window_end"], [F.desc("n"), value_col], limit
    )
    return ranked_df.select("window_end", "rnk", value_col, "n")


def top_per_window(
    df: DataFrame, time_col: str, value_col: str, windows: TimeWindows, limit: int
) -> DataFrame:
    """Return the `limit` most frequent non-null values per window, one row per rank."""
    non_null_df = df.filter(F.isnotnull(value_col))
    counts_df = aggregate_windows(
        non_null_df, [value_col], time_col, windows, n=F.count("*")
    )
    return rank_by_frequency(counts_df, value_col, limit)


def collect_window_rankings(ranked_df: DataFrame, value_col: str) -> DataFrame:
    """Collect each window's ranking into the array column `top`, sorted by rank."""
    entries = F.sort_array(F.collect_list(F.struct("rnk", value_col, "n")))
    return ranked_df.groupBy("window_end").agg(entries.alias("top"))


def top_k_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: int,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with its `k` largest non-null values, descending, in the array `top`.

    `state_df` is a previous result to merge in.
    """
    candidates_df = union_optional(
        df.select(*keys, value_col), _explode_saved_values(state_df, keys, value_col)
    )
    top_k_df = top_n_per_group(candidates_df, keys, [F.desc(value_col)], k)
    return top_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col), asc=False).alias("top")
    )


def with_running_top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    k: int,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Add columns `top1` to `top<k>` with each key's largest non-null values so far.

    Duplicate values occupy separate ranks, and unfilled ranks are null. `state_df` is the output
    of `top_k_values` for earlier rows.
    """
    pieces = Pieces(df, keys, order)
    combined_df = union_optional(
        df.withColumn("_is_row", F.lit(True)),
        _explode_saved_values(state_df, keys, value_col),
    )
    combined_df = pieces.with_summaries(
        combined_df, lambda hot_df: _top_k_before_piece(hot_df, pieces, value_col, k)
    )
    previous_top_df = _with_previous_top_k(combined_df, pieces.within, value_col, k)
    top_cols = [
        F.greatest(f"_holder{rank}", _candidate_for_rank(value_col, rank)).alias(
            f"top{rank}"
        )
        for rank in range(1, k + 1)
    ]
    return previous_top_df.filter("_is_row").select(*df.columns, *top_cols)


def _candidate_for_rank(value_col: str, rank: int) -> Column:
    """Return the candidate for `rank`: the row's value, or the one it displaces from the rank above."""
    if rank == 1:
        return F.col(value_col)
    higher_rank_col = f"_holder{rank - 1}"
    return F.when(
        F.isnotnull(value_col) & F.isnotnull(higher_rank_col),
        F.least(value_col, higher_rank_col),
    )


def _with_previous_top_k(
    df: DataFrame, window: WindowSpec, value_col: str, k: int
) -> DataFrame:
    """Add each rank's value before the current row, as the maximum of its preceding candidates."""
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    for rank in range(1, k + 1):
        df = df.withColumn(
            f"_holder{rank}",
            F.max(_candidate_for_rank(value_col, rank)).over(preceding_frame),
        )
    return df


def _top_k_before_piece(
    df: DataFrame, pieces: Pieces, value_col: str, k: int
) -> DataFrame:
    keys = pieces.keys
    top_k_df = top_n_per_group(df, [*keys, PIECE], [F.desc(value_col)], k)
    previous_top_df = _with_previous_top_k(
        top_k_df, pieces.across.orderBy(PIECE, "rnk"), value_col, k
    )
    top_values = F.array(*(f"_holder{rank}" for rank in range(1, k + 1)))
    return previous_top_df.filter("rnk = 1").select(
        *keys, PIECE, F.explode(top_values).alias(value_col)
    )


def _explode_saved_values(
    state_df: DataFrame | None, keys: Sequence[str], value_col: str
) -> DataFrame | None:
    return (
        None
        if state_df is None
        else state_df.select(*keys, F.explode("top").alias(value_col))
    )
