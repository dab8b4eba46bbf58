"""Alerts on readings: rows with `seq`, sensor `id`, time `ts`, level `vc` and `arrival_time`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import shift_time
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.joins import latest_join
from gaugeflow.operators.lateness import with_arrival_clock
from gaugeflow.operators.scan import add_preceding_aggregates, runs
from gaugeflow.operators.windows import sessions

DEFAULT_THRESHOLD = 10


def previous_reading_folds() -> Folds:
    """Return the per-sensor state aggregates that `jumps` uses when a TTL is set."""
    return {"prev_vc": folds.last("vc"), "prev_ms": folds.last("clock_ms")}


def jumps(
    readings: DataFrame,
    limit: int = 10,
    initial_level: int = 0,
    forget_after_ms: int | None = None,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Return readings that differ by more than `limit` from their sensor's last level, `prev_vc`.

    `initial_level` is used if there is no previous level, or if it has expired because the maximum
    arrival time has since advanced by the TTL `forget_after_ms`. `saved` holds the state of
    `previous_reading_folds` from earlier batches.
    """
    prev_level = F.col("prev_vc")
    aggregates = {"prev_vc": folds.last("vc")}
    if forget_after_ms is not None:
        prev_level = F.when(
            F.col("clock_ms") - F.col("prev_ms") < forget_after_ms, prev_level
        )
        readings = with_arrival_clock(readings)
        aggregates = previous_reading_folds()
    valid_df = readings.filter("vc IS NOT NULL")
    return (
        add_preceding_aggregates(valid_df, ["id"], ["seq"], aggregates, saved)
        .withColumn("prev_vc", F.coalesce(prev_level, F.lit(initial_level)))
        .filter(f"abs(CAST(vc AS BIGINT) - prev_vc) > {limit}")
        .drop("prev_ms")
    )


def filter_above_threshold(
    readings: DataFrame, rules: DataFrame, default: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return readings above the `threshold` in effect at their arrival, with its `rule_seq`.

    `rules` has `seq`, `arrival_time` and the new threshold `num`. A rule applies to all sensors
    from its arrival time. Before the first rule, the threshold is `default` and `rule_seq` is null.
    """
    arrival_ms = F.unix_millis("arrival_time").alias("_arrival_ms")
    rule_history = rules.select(arrival_ms, "seq", "num")
    return (
        latest_join(
            readings.select("*", arrival_ms), rule_history, "_arrival_ms", "seq"
        )
        .select(
            *readings.columns,
            F.coalesce("version.num", F.lit(default)).alias("threshold"),
            F.col("version.seq").alias("rule_seq"),
        )
        .filter("vc > threshold")
    )


def sessionize_alerts(alerts: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Group each sensor's alerts into sessions with at most `gap_ms` between arrivals."""
    aggregates = {"n": folds.count(), "peak_vc": folds.highest("vc")}
    sessions_df = sessions(
        alerts, ["id"], "arrival_time", gap_ms, aggregates, tie_break=["seq"]
    )
    bound_exprs = "start_ms AS first_ms", f"end_ms - {gap_ms} AS last_ms"
    return sessions_df.selectExpr("id", *bound_exprs, *aggregates)


def detect_sustained_highs(
    readings: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    hold_s: int = 5,
    disorder_s: int = 3,
) -> DataFrame:
    """Return periods in which a sensor stayed above `threshold` for over `hold_s` of event time.

    A period's `deadline` is `hold_s` after its first reading. A normal reading at or before it
    cancels the alert; `cleared_ts` is the time of the first normal reading. An alert fires only
    once the feed's maximum event time is more than `disorder_s` past the deadline.
    """
    valid_df = readings.filter("ts IS NOT NULL AND vc IS NOT NULL")
    is_high = F.col("vc") > threshold
    # Each run holds consecutive high readings and the normal readings that follow them.
    runs_df = runs(
        valid_df,
        ["id"],
        ["ts", "seq"],
        context={"was_high": folds.last(is_high)},
        opens=F.isnull("was_high") | (is_high & ~F.col("was_high")),
        folds={
            "cleared_ts": folds.lowest(F.when(~is_high, F.col("ts"))),
            "n": folds.count(is_high),
            "peak_vc": folds.highest("vc"),
        },
    )
    watermark = valid_df.select(shift_time(F.max("ts"), -disorder_s)).scalar()
    return (
        runs_df.withColumn("deadline", shift_time("ts", hold_s))
        .filter("n > 0 AND (cleared_ts IS NULL OR cleared_ts > deadline)")
        .filter(F.col("deadline") < watermark)
        .selectExpr("seq AS start_seq", "id", "deadline", "cleared_ts", "n", "peak_vc")
    )
