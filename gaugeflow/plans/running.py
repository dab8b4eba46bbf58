"""Running aggregates per sensor, computed for each reading in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions import folds
from gaugeflow.functions.folds import Folds
from gaugeflow.operators.running import max_row_folds, min_row_folds, one_field_folds
from gaugeflow.operators.scan import add_running_aggregates
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.streaming.replay import Replay, create_job_paths
from gaugeflow.streaming.running import (
    RunningAggregate,
    RunningAverage,
    RunningHistogram,
    RunningTopLevels,
    SensorState,
)

_RUNNING_WINDOW_CLAUSE = "WINDOW so_far AS (PARTITION BY id ORDER BY seq)"


def _compute_running_per_sensor(
    spark: SparkSession, sf_dir: str, aggregates: Folds
) -> DataFrame:
    readings_df = read_feed(spark, sf_dir, "readings").drop("arrival_time")
    return add_running_aggregates(readings_df, ["id"], ["seq"], aggregates)


RUNNING_SUM_SQL = f"""
SELECT seq, id, first_value(ts) OVER so_far AS ts, (sum(vc) OVER so_far)::BIGINT AS vc
FROM readings {_RUNNING_WINDOW_CLAUSE}
"""


def running_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running sum of levels, with the timestamp of its first reading."""
    return _compute_running_per_sensor(
        spark, sf_dir, one_field_folds(folds.total, "vc", ["ts"])
    )


RUNNING_MIN_SQL = f"""
SELECT seq, id, first_value(ts) OVER so_far AS ts, min(vc) OVER so_far AS vc
FROM readings {_RUNNING_WINDOW_CLAUSE}
"""


def running_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running minimum level, with the timestamp of its first reading."""
    return _compute_running_per_sensor(
        spark, sf_dir, one_field_folds(folds.lowest, "vc", ["ts"])
    )


RUNNING_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER so_far AS ts, max(vc) OVER so_far AS vc
FROM readings {_RUNNING_WINDOW_CLAUSE}
"""


def running_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running maximum level, with the timestamp of its first reading."""
    return _compute_running_per_sensor(
        spark, sf_dir, one_field_folds(folds.highest, "vc", ["ts"])
    )


RUNNING_READING_SQL = f"""
SELECT seq, id, ts, (sum(vc) OVER so_far)::BIGINT AS vc FROM readings {_RUNNING_WINDOW_CLAUSE}
"""


def running_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-column running aggregates for each sensor: last timestamp and sum of levels."""
    return _compute_running_per_sensor(
        spark, sf_dir, {"ts": folds.last("ts"), "vc": folds.total("vc")}
    )


def _extreme_reading_sql(agg_func: str, readings_sql: str = "readings") -> str:
    return f"""
WITH reached AS (SELECT seq, id, {agg_func}(vc) OVER so_far AS vc FROM {readings_sql} {_RUNNING_WINDOW_CLAUSE}),
earliest AS (
    SELECT * FROM {readings_sql} QUALIFY row_number() OVER (PARTITION BY id, vc ORDER BY seq) = 1)
SELECT r.seq, r.id, e.seq AS best_seq, e.ts, r.vc
FROM reached r LEFT JOIN earliest e ON r.id IS NOT DISTINCT FROM e.id AND r.vc = e.vc
"""


def _unpack_best(df: DataFrame) -> DataFrame:
    return df.selectExpr("seq", "id", "best.seq AS best_seq", "best.ts", "best.vc")


LOWEST_READING_SQL = _extreme_reading_sql("min")


def lowest_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full record at each sensor's running minimum, keeping the earliest on ties."""
    return _unpack_best(
        _compute_running_per_sensor(spark, sf_dir, min_row_folds("vc", "seq", ["ts"]))
    )


HIGHEST_READING_SQL = _extreme_reading_sql("max")


def highest_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full record at each sensor's running maximum, keeping the earliest on ties."""
    return _unpack_best(
        _compute_running_per_sensor(spark, sf_dir, max_row_folds("vc", "seq", ["ts"]))
    )


STREAMED_TOTALS_SQL = f"""
SELECT seq, id, (sum(vc) OVER so_far)::BIGINT AS vc_sum FROM {sql.valid_readings()} {_RUNNING_WINDOW_CLAUSE}
"""


def streamed_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running sum of levels from the stream of raw lines."""
    aggregates = {"vc_sum": folds.total("vc")}
    job = RunningAggregate(
        aggregates=aggregates, **create_job_paths(spark, "output", "rejects")
    )
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


STREAMED_AVERAGES_SQL = f"""
SELECT seq, id, sum(vc) OVER so_far / count(*) OVER so_far AS vc_avg
FROM {sql.valid_readings()} {_RUNNING_WINDOW_CLAUSE}
"""


def streamed_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running average level from the stream of raw lines."""
    job = RunningAverage(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


STREAMED_HIGHEST_READING_SQL = _extreme_reading_sql("max", sql.valid_readings())


def streamed_highest_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full record at each sensor's running maximum from the stream of raw lines."""
    aggregates = max_row_folds("vc", "seq", ["ts"])
    job = RunningAggregate(
        aggregates=aggregates, **create_job_paths(spark, "output", "rejects")
    )
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return _unpack_best(read_appended(spark, job.output))


STREAMED_TOP_THREE_SQL = f"""
SELECT seq, id, top[1] AS top1, top[2] AS top2, top[3] AS top3
FROM (SELECT seq, id, max(vc, 3) OVER so_far AS top FROM {sql.valid_readings()} {_RUNNING_WINDOW_CLAUSE})
"""


def streamed_top_three(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's three highest levels so far from the stream of raw lines."""
    job = RunningTopLevels(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


STREAMED_HISTOGRAMS_SQL = f"""
WITH counted AS (
    SELECT seq, id, vc, row_number() OVER level AS n, lead(seq) OVER level AS next_seq
    FROM {sql.valid_readings()} WINDOW level AS (PARTITION BY id, vc ORDER BY seq))
SELECT r.seq, r.id, r.vc, r.n, string_agg(c.vc || ':' || c.n, ',' ORDER BY c.vc) AS level_counts
FROM counted r JOIN counted c
    ON c.id = r.id AND c.seq <= r.seq AND (c.next_seq IS NULL OR c.next_seq > r.seq)
GROUP BY r.seq, r.id, r.vc, r.n
"""


def streamed_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's running histogram of levels from the stream of raw lines."""
    job = RunningHistogram(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


SENSOR_STATES_SQL = """
SELECT id, count(*) AS n, max(seq) AS last_seq,
    last(ts ORDER BY seq) AS last_ts, last(vc ORDER BY seq) AS last_vc,
    sum(vc)::BIGINT AS vc_sum, sum(vc) / count(vc) AS vc_avg, min(vc) AS vc_min, max(vc) AS vc_max,
    first(seq ORDER BY vc DESC, seq) FILTER (vc IS NOT NULL) AS peak_seq
FROM readings GROUP BY id
"""


def sensor_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per sensor with its current state, maintained by upserts."""
    job = SensorState(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "readings").through(job)
    return KeyedTable(spark, job.output, job.keys).read()
