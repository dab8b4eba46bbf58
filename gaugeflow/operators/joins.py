"""Joins by key and time.

Time is part of every join key, so a hot sensor is spread over many tasks and its rows are compared
only with rows close in time. If a sensor is skewed on a single timestamp, Spark's adaptive skew
join splits the partition. Results have the keys once, and the other columns as `left_*` and
`right_*`. A null key or time matches nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import floor_to, shift_time
from gaugeflow.operators.frames import array_literal, union_optional, with_bucket_index
from gaugeflow.operators.lateness import with_event_time
from gaugeflow.operators.scan import add_running_aggregates

SALT = "_salt"

# Spark's watermark starts at the epoch, so event times are shifted by this offset to fall after it.
_EPOCH_SHIFT_S = 4 * 10**12


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    disorder_s: int | None = None,
) -> DataFrame:
    """Join rows with the same key whose epoch seconds fall in the same tumbling window.

    On streams, `disorder_s` lets Spark evict a window's state once both sides are that far past it.
    A row that lags further behind its own side may then lose its matches.
    """
    on = (
        [*keys, "window_start"]
        if disorder_s is None
        else [*keys, "window_start", "window"]
    )

    def prepare_side(df: DataFrame, prefix: str) -> DataFrame:
        df = df.filter(F.isnotnull(time_col)).withColumn(
            "window_start", floor_to(time_col, size_s)
        )
        if disorder_s is not None:
            shifted = F.greatest(
                shift_time(time_col, _EPOCH_SHIFT_S - _EPOCH_SHIFT_S % size_s), F.lit(0)
            )
            df = with_event_time(df, shifted, disorder_s, "_moved")
            df = df.withColumn("window", F.window("_moved", f"{size_s} seconds")).drop(
                "_moved"
            )
        return prefix_columns(df, prefix, on)

    return (
        prepare_side(left, "left").join(prepare_side(right, "right"), on).drop("window")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Join rows with the same key where `left + lower <= right <= left + upper` in integer time.

    Time is bucketed by the interval width. Each right row is replicated to the one or two buckets
    that can hold its matches, so put the smaller input on the right.
    """
    if lower > upper:
        raise ValueError(f"lower bound {lower} is above upper bound {upper}")
    width = upper - lower + 1
    candidate_buckets = [
        floor_to(shift_time(time_col, -bound), width) for bound in (upper, lower)
    ]
    on = [*keys, "_bucket"]
    left = prefix_columns(
        left.withColumn("_bucket", floor_to(time_col, width)), "left", on
    )
    right = right.withColumn(
        "_bucket", F.explode(F.array_distinct(F.array(*candidate_buckets)))
    )
    time_diff = F.try_subtract(f"right_{time_col}", f"left_{time_col}")
    joined_df = left.join(prefix_columns(right, "right", on), on)
    return joined_df.filter(time_diff.between(lower, upper)).drop("_bucket")


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: str,
    tolerance: int,
) -> DataFrame:
    """Add the struct `partner` to every left row: the nearest right row with its key, or null.

    A match is at most `tolerance` units of integer time away; ties are broken by lowest `order`.
    The right side is deduplicated by key and time, then collected into one small map per time
    bucket, so duplicates never cause fan-out. Each left row probes its map `2 * tolerance + 1`
    times, which suits small tolerances.
    """
    width = 8 * tolerance + 1
    value_cols = [
        name for name in right.columns if name not in (*keys, time_col, order)
    ]
    first_values = (F.min_by(name, order).alias(name) for name in (order, *value_cols))
    buckets = [
        floor_to(shift_time(time_col, offset), width)
        for offset in (-tolerance, tolerance)
    ]
    map_entry = F.struct(time_col, F.struct(order, time_col, *value_cols))
    lookup_df = (
        right.filter(F.isnotnull(time_col))
        .groupBy(*keys, time_col)
        .agg(*first_values)
        .withColumn("_bucket", F.explode(F.array_distinct(F.array(*buckets))))
        .groupBy(*keys, "_bucket")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_near"))
    )

    def probe(offset: int) -> Column:
        return F.try_element_at("_near", F.try_add(time_col, F.lit(offset)))

    nearest = F.coalesce(
        probe(0), *(F.least(probe(-i), probe(i)) for i in range(1, tolerance + 1))
    )
    bucketed_df = left.withColumn("_bucket", floor_to(time_col, width))
    joined_df = bucketed_df.join(lookup_df, [*keys, "_bucket"], "left")
    return joined_df.select(*left.columns, nearest.alias("partner"))


def latest_join(
    df: DataFrame,
    versions: DataFrame,
    time_col: str,
    order: str,
    max_inlined: int = 10_000,
) -> DataFrame:
    """As-of join: add the struct `version`, the latest of `versions` at or before each row's time.

    Versions apply to all rows. Ties are broken by highest `order`, and `version` is null before the
    first one. `time_col` and `order` name integer columns present on both sides.

    A history of at most `max_inlined` versions is inlined as a literal and searched without a
    shuffle. A longer one is unioned with the rows and forward-filled in time order.
    """
    payload = F.struct(
        order, *(name for name in versions.columns if name not in (time_col, order))
    )
    history = versions.select(time_col, order, payload.alias("version"))
    json_df = history.orderBy(time_col, order).select(F.to_json(F.struct("*")))
    json_items = [version for (version,) in json_df.take(max_inlined + 1)]
    if len(json_items) <= max_inlined:
        inlined = array_literal(json_items, history.schema)
        indexed_df = with_bucket_index(
            df, "_begun", {time_col: inlined[time_col]}, len(json_items)
        )
        effective_version = F.get(inlined["version"], F.expr("_begun - 1"))
        return indexed_df.select(*df.columns, effective_version.alias("version"))

    probe_df = df.withColumn("_asks", F.lit(True))
    merged_df = union_optional(probe_df, history.withColumn("_asks", F.lit(False)))
    filled_df = add_running_aggregates(
        merged_df,
        [],
        [time_col, "_asks", order],
        {"version": folds.last_known("version")},
    )
    return filled_df.filter("_asks").drop("_asks")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    skew_key: Column,
    left_hot_keys: Sequence,
    right_hot_keys: Sequence,
    ways: int,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides as an extra join key that spreads each hot key over `ways` buckets.

    `skew_key` must be equal in matching rows. Rows on the skewed side get one salt each, and rows
    on the other side are replicated for every salt. Streams need this because Spark's adaptive
    skew handling does not apply to stateful joins.
    """
    right_hot_keys = [value for value in right_hot_keys if value not in left_hot_keys]

    def add_salt(
        df: DataFrame, salted_keys: Sequence, replicated_keys: Sequence
    ) -> DataFrame:
        # Hashing the input partition ID spreads even identical rows, and is stable across retries.
        row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(ways))
        salts = (
            F.when(skew_key.isin(*salted_keys), F.array(row_salt))
            .when(
                skew_key.isin(*replicated_keys), F.sequence(F.lit(0), F.lit(ways - 1))
            )
            .otherwise(F.lit([0]))
        )
        return df.withColumn(SALT, F.explode(salts))

    return add_salt(left, left_hot_keys, right_hot_keys), add_salt(
        right, right_hot_keys, left_hot_keys
    )


def prefix_columns(df: DataFrame, prefix: str, but: Sequence[str]) -> DataFrame:
    return df.toDF(
        *(name if name in but else f"{prefix}_{name}" for name in df.columns)
    )
