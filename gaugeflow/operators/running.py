"""Running aggregates that preserve the shape of their input, and running histograms.

The `*_folds` functions define aggregates. Pass the result to `scan.add_running_aggregates` for
batch input or to `streaming.running.RunningAggregate` for streaming input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.folds import Fold, Folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.pieces import PIECE, Pieces
from gaugeflow.operators.scan import totals

# Each row in a block uses one bit of a BIGINT bitmask.
_BLOCK_ROWS = 64


def one_field_folds(
    agg_fn: Callable[[str], Fold], value_col: str, other_cols: Sequence[str]
) -> Folds:
    """Aggregate `value_col` in place, taking `other_cols` from the key's first row."""
    return {value_col: agg_fn(value_col)} | {
        name: folds.first(name) for name in other_cols
    }


def min_row_folds(value_col: str, order: str, other_cols: Sequence[str]) -> Folds:
    """Select the row with the minimum non-null value as the struct `best`, the earliest if tied."""
    row = F.struct(value_col, order, *other_cols)
    return {"best": folds.lowest(F.when(F.isnotnull(value_col), row))}


def max_row_folds(value_col: str, order: str, other_cols: Sequence[str]) -> Folds:
    """Like `min_row_folds`, but for the maximum value. `order` must be an integer column."""
    row = F.struct(
        value_col, F.bitwise_not(order).alias("earliness"), order, *other_cols
    )
    return {"best": folds.highest(F.when(F.isnotnull(value_col), row))}


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Count each non-null value per key as `n`, adding any previous counts from `state_df`."""
    return totals(
        df.filter(F.isnotnull(value_col)),
        [*keys, value_col],
        [],
        {"n": folds.count()},
        state_df,
    )


def running_histogram(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    state_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute the cumulative histogram per key at each row with a non-null value.

    The result has the order, key and value columns, `n` (the running count of the row's value) and
    `counts` (`value:count` pairs in ascending value order, parseable with `str_to_map`). Output
    size is rows times distinct values. `state_df` is the output of `histogram` for earlier rows.

    The input is shuffled once. A histogram is built at the end of each small block of rows, and
    each row's histogram is derived from it by subtracting the later rows in the block.
    """
    df = df.filter(F.isnotnull(value_col)).select(*order, *keys, value_col)
    pieces = Pieces(df, keys, order, row_count)
    combined_df = union_optional(df.withColumn("n", F.lit(1)), state_df)
    combined_df = pieces.with_summaries(
        combined_df, lambda hot_df: _forward_fill_counts(hot_df, pieces, value_col)
    )
    blocks_df = _build_block_histograms(combined_df, pieces, value_col)
    labels = F.expr(
        "transform(_bars, bar -> bar._labels[bit_count(bar._mask & _later)])"
    )
    counts = F.concat_ws(",", labels).alias("counts")
    return blocks_df.select(*keys, "_bars", F.inline("_rows")).select(
        *df.columns, "n", counts
    )


def _forward_fill_counts(df: DataFrame, pieces: Pieces, value_col: str) -> DataFrame:
    """Forward-fill each value's cumulative count into subsequent pieces until it next changes."""
    value_window = Window.partitionBy(*pieces.keys, value_col).orderBy(PIECE)
    valid_until = F.coalesce(F.lead(PIECE).over(value_window), pieces.last_piece)
    return (
        df.groupBy(*pieces.keys, value_col, PIECE)
        .agg(F.sum("n").alias("n"))
        .withColumns({"n": F.sum("n").over(value_window), "_until": valid_until})
        .filter(f"{PIECE} < _until")
        .withColumn(PIECE, F.explode(F.sequence(F.col(PIECE) + 1, "_until")))
        .drop("_until")
    )


def _build_block_histograms(df: DataFrame, pieces: Pieces, value_col: str) -> DataFrame:
    """Return each block's `_rows` and its end-of-block histogram bins, `_bars`, sorted by value.

    A row's `_later` bitmask marks the later rows in its block, and a bin's `_mask` marks the rows
    with that bin's value. `_labels[i]` is the bin's `value:count` string excluding its last `i`
    rows in the block, or null if that count is 0.
    """
    piece_keys = [*pieces.keys, PIECE]
    is_data_row = F.isnotnull(pieces.order[0])
    row_number = F.count_if(is_data_row).over(
        pieces.within.rowsBetween(Window.unboundedPreceding, 0)
    )
    row_struct = F.struct(
        F.expr("shiftleft(-2L, _bit) AS _later"), *pieces.order, value_col
    )
    value_window = Window.partitionBy(*piece_keys, value_col).orderBy("_block")
    last_block = F.max("_block").over(Window.partitionBy(*piece_keys))

    def add_running_count(row: Column) -> Column:
        later_count = F.bit_count(row["_later"].bitwiseAND(F.col("_mask")))
        return row.withField("n", F.col("n") - later_count)

    def format_label(excluded_count: Column) -> Column:
        return F.when(
            F.col("n") > excluded_count,
            F.concat_ws(":", value_col, F.col("n") - excluded_count),
        )

    labels = F.transform(
        F.sequence(F.lit(0), F.bit_count("_mask")), format_label
    ).alias("_labels")
    return (
        df.withColumn("_number", row_number)
        .withColumn("_block", F.expr(f"_number DIV {_BLOCK_ROWS}"))
        .withColumn("_bit", F.expr(f"int(_number % {_BLOCK_ROWS})"))
        .groupBy(*piece_keys, value_col, "_block")
        .agg(
            F.sum("n").alias("n"),
            F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_mask"),
            F.collect_list(F.when(is_data_row, row_struct)).alias("_rows"),
        )
        .withColumn("n", F.sum("n").over(value_window))
        .withColumn(
            "_until", F.coalesce(F.lead("_block").over(value_window) - 1, last_block)
        )
        .withColumn("_valid_in", F.explode(F.sequence("_block", "_until")))
        .withColumn("_mask", F.expr("IF(_valid_in = _block, _mask, 0)"))
        .withColumn(
            "_rows",
            F.when(F.col("_mask") != 0, F.transform("_rows", add_running_count)),
        )
        .groupBy(*piece_keys, "_valid_in")
        .agg(
            F.sort_array(F.collect_list(F.struct(value_col, "_mask", labels))).alias(
                "_bars"
            ),
            F.flatten(F.collect_list("_rows")).alias("_rows"),
        )
    )
