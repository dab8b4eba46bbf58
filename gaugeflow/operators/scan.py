"""Cumulative aggregates (prefix scans), per key or global, with hot keys processed in parallel.

Rows are shuffled once, by key and piece (see `pieces`). Each piece of a hot key is seeded with a
summary row that aggregates all preceding rows, so a regular window gives the exact result.

To resume from an earlier call, pass the output of `totals` for the earlier rows as `state_df`.
Passing an approximate `row_count` avoids an extra pass over the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.folds import Folds
from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.pieces import PIECE, Pieces

_IS_ROW = "_is_row"
_RUN_ID = "_run"


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    state_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add or replace a column per aggregate, over the key's rows up to and including each row."""
    pieces = Pieces(rows, keys, order, row_count)
    return _prefix_scan(
        rows,
        pieces,
        folds,
        state_df,
        _build_window_exprs(folds, _cumulative_frame(pieces.within)),
    ).drop(PIECE)


def add_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    state_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a column per aggregate over the key's preceding rows, or null if there are none."""
    pieces = Pieces(rows, keys, order, row_count)
    return _prefix_scan(
        rows,
        pieces,
        folds,
        state_df,
        _build_window_exprs(folds, _before(pieces.within)),
    ).drop(PIECE)


def add_before_after_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], folds: Folds
) -> DataFrame:
    """Add preceding and running aggregates in one pass, as the structs `before` and `after`."""
    pieces = Pieces(rows, keys, order)
    struct_cols = {
        name: F.struct(
            *(
                expr.alias(field)
                for field, expr in _build_window_exprs(folds, frame).items()
            )
        )
        for name, frame in (
            ("before", _before(pieces.within)),
            ("after", _cumulative_frame(pieces.within)),
        )
    }
    return _prefix_scan(rows, pieces, folds, None, struct_cols).drop(PIECE, *folds)


def totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate all rows into one row per key. Only `first` and `last` require `order`."""
    inputs_df = union_optional(_add_aggregate_inputs(rows, folds), state_df)
    return inputs_df.groupBy(*keys).agg(*_build_agg_exprs(folds, order))


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    context: Folds,
    opens: Column,
    folds: Folds,
) -> DataFrame:
    """Group each key's consecutive rows into runs of any length, and aggregate each to one row.

    A run starts at each row where `opens` is true or null. The condition uses the `context`
    columns, which aggregate the preceding rows and are therefore null on a key's first row. The
    result contains the keys, the order columns of the run's first row, and the aggregates.
    """
    pieces = Pieces(rows, keys, order)
    run_start = F.when(F.coalesce(opens, F.lit(True)), F.struct(*order))
    fragments_df = (
        _prefix_scan(
            rows,
            pieces,
            context,
            None,
            _build_window_exprs(context, _before(pieces.within)),
            spread=True,
        )
        .withColumn(
            _RUN_ID,
            F.last(run_start, ignorenulls=True).over(_cumulative_frame(pieces.within)),
        )
        .transform(_add_aggregate_inputs, folds)
        .groupBy(*keys, PIECE, _RUN_ID)
        .agg(*_build_agg_exprs(folds, order))
    )
    runs_df = (
        _merge_run_fragments(fragments_df, pieces, folds)
        if pieces.any_cut
        else fragments_df
    )
    return runs_df.select(*keys, f"{_RUN_ID}.*", *folds)


def _merge_run_fragments(
    fragments_df: DataFrame, pieces: Pieces, folds: Folds
) -> DataFrame:
    """Merge each piece's leading fragment into the run that started in an earlier piece.

    Only the leading fragment and last run of each piece share a window partition per key. Every
    other run gets its own.
    """
    last_run_id = F.max(_RUN_ID).over(Window.partitionBy(*pieces.keys, PIECE))
    boundary_window = Window.partitionBy(*pieces.keys, "_inner_run").orderBy(
        PIECE, _RUN_ID
    )
    return (
        fragments_df.withColumn(
            "_inner_run", F.when(F.col(_RUN_ID) < last_run_id, F.col(_RUN_ID))
        )
        .transform(pieces.spread, "_inner_run")
        .withColumn(
            _RUN_ID,
            F.last(_RUN_ID, ignorenulls=True).over(_cumulative_frame(boundary_window)),
        )
        .groupBy(*pieces.keys, "_inner_run", _RUN_ID)
        .agg(*_build_agg_exprs(folds, [PIECE]))
    )


def _prefix_scan(
    rows: DataFrame,
    pieces: Pieces,
    folds: Folds,
    state_df: DataFrame | None,
    window_exprs: dict[str, Column],
    spread: bool = False,
) -> DataFrame:
    """Add the `window_exprs` columns, evaluated after seeding each piece with its summary row."""
    inputs_df = union_optional(
        _add_aggregate_inputs(rows, folds).withColumn(_IS_ROW, F.lit(True)), state_df
    )
    combined_df = pieces.with_summaries(
        inputs_df, lambda hot_df: _aggregate_preceding_chunks(hot_df, pieces, folds)
    )
    if spread:
        combined_df = pieces.spread(combined_df)
    return combined_df.withColumns(window_exprs).filter(_IS_ROW).drop(_IS_ROW)


def _aggregate_preceding_chunks(
    inputs_df: DataFrame, pieces: Pieces, folds: Folds
) -> DataFrame:
    """For each piece except a key's first, return one row that aggregates the preceding pieces.

    The window processes one pre-aggregated row per piece, regardless of input size.
    """
    preceding_frame = _before(pieces.across.orderBy(PIECE))
    return (
        inputs_df.groupBy(*pieces.keys, PIECE)
        .agg(*_build_agg_exprs(folds, pieces.order))
        .withColumns(
            {
                **_build_window_exprs(folds, preceding_frame),
                "_earlier": F.count("*").over(preceding_frame),
            }
        )
        .filter("_earlier > 0")
        .drop("_earlier")
    )


def _add_aggregate_inputs(rows: DataFrame, folds: Folds) -> DataFrame:
    return rows.withColumns({name: fold.value for name, fold in folds.items()})


def _build_window_exprs(folds: Folds, frame: WindowSpec) -> dict[str, Column]:
    return {
        name: fold.in_order(F.col(name)).over(frame) for name, fold in folds.items()
    }


def _build_agg_exprs(folds: Folds, order: Sequence[str]) -> list[Column]:
    sort_key = F.struct(*order)
    return [
        fold.by_position(F.col(name), sort_key).alias(name)
        for name, fold in folds.items()
    ]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
