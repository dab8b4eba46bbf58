"""Data quality checks for feeds: malformed lines, duplicates, source lag and sensor drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import (
    NETWORK_TIMEZONE,
    floor_to,
    format_hour,
    shift_time,
)
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.joins import nearest_join
from gaugeflow.operators.lateness import is_late, with_arrival_clock
from gaugeflow.operators.scan import add_preceding_aggregates, runs

READING_CONTENT = ("id", "ts", "vc")
_BLOCK_BITS = 16


def previous_copy_folds() -> Folds:
    """Return the aggregates that `drop_resends` uses as deduplication state."""
    return {"copy_ms": folds.highest("clock_ms")}


def drop_resends(
    readings: DataFrame,
    ttl_ms: int,
    state_df: DataFrame | None = None,
    dedup_cols: Sequence[str] = READING_CONTENT,
) -> DataFrame:
    """Drop duplicates whose `clock_ms` is less than `ttl_ms` after the previous occurrence.

    `clock_ms` is the running maximum arrival time. Duplicates match on `dedup_cols`, with nulls
    treated as equal. `state_df` holds the totals of `previous_copy_folds` over earlier readings.
    """
    return (
        add_preceding_aggregates(
            with_arrival_clock(readings),
            dedup_cols,
            ["seq"],
            previous_copy_folds(),
            state_df,
        )
        .filter(f"copy_ms IS NULL OR clock_ms - copy_ms >= {ttl_ms}")
        .drop("copy_ms")
    )


def compute_hourly_health(
    parsed_df: DataFrame,
    watermark_delay_s: int = 3,
    timezone: str = NETWORK_TIMEZONE,
    row_count: int | None = None,
) -> DataFrame:
    """Count lines, rejected lines, sensors, late readings and duplicates per arrival hour.

    `parsed_df` is the output of `parse_readings`. Late readings and duplicates are detected across
    the whole feed. Passing an approximate `row_count` avoids an extra scan.
    """
    is_valid = F.isnull("reason")
    local_seconds = F.unix_seconds(F.from_utc_timestamp("arrival_time", timezone))
    reading_cols = (
        F.when(is_valid, F.col(name)).alias(name) for name in READING_CONTENT
    )
    lines_df = parsed_df.select(
        "seq", *reading_cols, floor_to(local_seconds, 3600).alias("hour")
    )
    # Grouping sets produce one row per sensor and hour, and one per distinct reading, in one pass.
    grouped_df = (
        add_preceding_aggregates(
            lines_df, [], ["seq"], {"mark": folds.highest("ts")}, row_count=row_count
        )
        .withColumns(
            {"is_valid": F.isnotnull("ts"), "late": is_late("ts", watermark_delay_s)}
        )
        .groupingSets([["hour", "id"], READING_CONTENT], "hour", *READING_CONTENT)
        .agg(
            (F.grouping("hour") == 0).alias("of_sensor"),
            F.min_by("hour", "seq").alias("first_hour"),
            F.count("*").alias("n"),
            F.count_if("is_valid").alias("n_valid"),
            F.count_if("late").alias("n_late"),
        )
    )
    hourly_df = grouped_df.groupBy("first_hour").agg(
        F.expr("sum(n) FILTER (WHERE of_sensor) AS n_lines"),
        F.expr("sum(n - n_valid) FILTER (WHERE of_sensor) AS n_rejected"),
        F.expr("count_if(of_sensor AND n_valid > 0) AS n_sensors"),
        F.expr("sum(n_late) FILTER (WHERE of_sensor) AS n_late"),
        F.expr("sum(IF(of_sensor, n_valid, -least(n_valid, 1))) AS n_resent"),
    )
    bucket = format_hour(F.timestamp_seconds("first_hour"), "UTC")
    return hourly_df.select(bucket.alias("bucket"), *hourly_df.columns[1:])


def compare_with_controls(
    readings: DataFrame, controls: DataFrame, max_gap_s: int = 2, tolerance: int = 10
) -> DataFrame:
    """Join to the nearest control within `max_gap_s` and report matches and differences per sensor."""
    readings_df, controls_df = (
        df.dropna(subset=list(READING_CONTENT)) for df in (readings, controls)
    )
    joined_df = nearest_join(
        readings_df, controls_df.drop("arrival_time"), ["id"], "ts", "seq", max_gap_s
    )
    difference = F.expr("CAST(vc AS BIGINT) - partner.vc")
    return joined_df.groupBy("id").agg(
        F.count("*").alias("n"),
        F.count(difference).alias("n_matched"),
        F.count_if(F.abs(difference) > tolerance).alias("n_disagree"),
        F.avg(difference).alias("mean_diff"),
        F.max(F.abs(difference)).alias("max_abs_diff"),
    )


def detect_flatlines(readings: DataFrame, min_readings: int) -> DataFrame:
    """Find each sensor's runs of at least `min_readings` consecutive readings with the same `vc`.

    A flatline suggests a jammed float or a frozen gauge. Null levels do not end a run.
    """
    arrival_ms = F.unix_millis("arrival_time")
    runs_df = runs(
        readings.filter("vc IS NOT NULL"),
        ["id"],
        ["seq"],
        context={"prev_vc": folds.last("vc")},
        opens=F.expr("vc != prev_vc"),
        folds={
            "vc": folds.highest("vc"),
            "n": folds.count(),
            "first_ms": folds.lowest(arrival_ms),
            "last_ms": folds.highest(arrival_ms),
        },
    )
    return runs_df.filter(F.col("n") >= min_readings).withColumnRenamed(
        "seq", "start_seq"
    )


def detect_clock_resets(readings: DataFrame, min_setback_s: int) -> DataFrame:
    """Find readings at least `min_setback_s` earlier than the sensor's previous timestamp, `prev_ts`.

    This indicates a clock reset. Event-time windows drop the sensor's readings until it is fixed.
    """
    timestamped_df = readings.filter("ts IS NOT NULL")
    lagged_df = add_preceding_aggregates(
        timestamped_df, ["id"], ["seq"], {"prev_ts": folds.last("ts")}
    )
    return lagged_df.filter(F.col("ts") <= shift_time("prev_ts", -min_setback_s))


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset gaps (`first_missing` to `last_missing`) between each partition's records.

    Offsets are grouped hierarchically into blocks. Each block reports the gaps between its child
    ranges, of which it has at most 65,536. The input is scanned once.
    """
    partition_keys = ["topic", "partition_no"]
    gap_dfs = []
    ranges_df = records.filter("offset_no IS NOT NULL").selectExpr(
        *partition_keys, "offset_no AS block", "offset_no AS low", "offset_no AS high"
    )
    gaps_expr = """inline_outer(transform(parts, (part, at) -> named_struct(
        'first_missing', try_add(get(parts, at - 1).high, 1),
        'last_missing', try_subtract(part.low, 1))))"""
    for _ in range(64 // _BLOCK_BITS):
        blocks_df = ranges_df.groupBy(
            *partition_keys, F.shiftrightunsigned("block", _BLOCK_BITS).alias("block")
        ).agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("parts"))
        gap_dfs.append(blocks_df.selectExpr(*partition_keys, gaps_expr))
        ranges_df = blocks_df.selectExpr(
            *partition_keys,
            "block",
            "parts[0].low AS low",
            "element_at(parts, -1).high AS high",
        )
    return reduce(DataFrame.union, gap_dfs).filter("first_missing <= last_missing")


def get_partition_max_times(records: DataFrame) -> DataFrame:
    """Return the maximum event and arrival time per topic partition. Supports streaming input."""
    return records.groupBy("topic", "partition_no").agg(
        F.max(F.unix_millis("record_time")).alias("event_ms"),
        F.max(F.unix_millis("arrival_time")).alias("arrival_ms"),
    )


def topic_progress(max_times_df: DataFrame, idle_timeout_ms: int = 5000) -> DataFrame:
    """Add `idle`, `lag_ms` and `progress_ms` to the output of `get_partition_max_times`.

    A topic's progress is the event time of its slowest non-idle partition. The window holds one
    row per partition.
    """
    topic_window = Window.partitionBy("topic")
    is_idle = (
        F.max("arrival_ms").over(topic_window) - F.col("arrival_ms") >= idle_timeout_ms
    )
    return max_times_df.withColumn("idle", is_idle).withColumns(
        {
            "lag_ms": F.max("event_ms").over(topic_window) - F.col("event_ms"),
            "progress_ms": F.min(F.when(~F.col("idle"), F.col("event_ms"))).over(
                topic_window
            ),
        }
    )
