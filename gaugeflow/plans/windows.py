"""Aggregations over time, count and session windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.functions.clock import format_day, format_timestamp
from gaugeflow.functions.text import format_pairs
from gaugeflow.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    TimeWindows,
    aggregate_windows,
    count_windows,
    sessions,
)
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.streaming.arrival_windows import (
    ArrivalWindowLists,
    ArrivalWindowSums,
    Sessions,
)
from gaugeflow.streaming.replay import Replay, create_job_paths
from gaugeflow.streaming.running import CountWindows


def _count_and_sum() -> dict[str, Column]:
    return {"n": F.count("*"), "vc_sum": F.sum("vc")}


def _sliding_sql(keys: str, seconds_expr: str, size: int, slide: int) -> str:
    return f"""
SELECT {keys} window_start, window_start + {size} AS window_end, {sql.COUNT_AND_SUM}
FROM (SELECT *, {sql.floor_to(seconds_expr, slide)} - unnest(range(0, {size}, {slide})) AS window_start
    FROM readings WHERE {seconds_expr} IS NOT NULL)
GROUP BY {keys} window_start
"""


SLIDING_TOTALS_SQL = _sliding_sql("id,", "ts", 10, 5)


def sliding_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum per sensor over 10 s event-time windows sliding every 5 s."""
    readings = read_feed(spark, sf_dir, "readings")
    return aggregate_windows(
        readings, ["id"], "ts", TimeWindows(10, 5), **_count_and_sum()
    )


NETWORK_TOTALS_SQL = _sliding_sql("", "ts", 10, 5)


def network_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum across sensors over 10 s event-time windows sliding every 5 s."""
    readings = read_feed(spark, sf_dir, "readings")
    return aggregate_windows(readings, [], "ts", TimeWindows(10, 5), **_count_and_sum())


SLIDING_DELIVERIES_SQL = _sliding_sql("id,", sql.ARRIVAL_S, 10, 2)


def sliding_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum per sensor over 10 s arrival-time windows sliding every 2 s."""
    readings = read_feed(spark, sf_dir, "readings")
    windows = TimeWindows(10, 2)
    return aggregate_windows(
        readings, ["id"], "arrival_time", windows, **_count_and_sum()
    )


DAILY_TOTALS_SQL = f"""
SELECT id, local_s - 28800 AS window_start,
    strftime(make_timestamp(local_s * 1000000), '%Y-%m-%d') AS local_day, {sql.COUNT_AND_SUM}
FROM (SELECT *, {sql.floor_to(f"{sql.ARRIVAL_S} + 28800", 86400)} AS local_s FROM readings)
GROUP BY id, local_s
"""


def daily_totals(spark: SparkSession, sf_dir: str, utc_offset_h: int = 8) -> DataFrame:
    """Compute the count and sum per sensor and local arrival date."""
    readings = read_feed(spark, sf_dir, "readings")
    daily_windows = TimeWindows(86_400, offset_s=-3600 * utc_offset_h)
    local_day = format_day(
        F.timestamp_seconds("window_start"), f"{utc_offset_h:+03}:00"
    )
    totals = aggregate_windows(
        readings, ["id"], "arrival_time", daily_windows, **_count_and_sum()
    )
    return totals.select(
        "id", "window_start", local_day.alias("local_day"), "n", "vc_sum"
    )


CONDENSED_READINGS_SQL = f"""
SELECT id, {sql.floor_to(sql.ARRIVAL_S, 10)} AS window_start,
    last(ts ORDER BY seq) AS ts, sum(vc)::BIGINT AS vc
FROM readings GROUP BY id, window_start
"""


def condensed_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample to the last `ts` and summed level per sensor and 10 s arrival-time window."""
    readings = read_feed(spark, sf_dir, "readings")
    aggregates = {"ts": F.max_by("ts", "seq"), "vc": F.sum("vc")}
    downsampled = aggregate_windows(
        readings, ["id"], "arrival_time", TimeWindows(10), **aggregates
    )
    return downsampled.drop("window_end")


LAST_FIVE_SQL = """
SELECT seq AS last_seq, id, row_number() OVER recent // 2 AS window_no,
    min(seq) OVER recent AS first_seq, count(*) OVER recent AS n,
    (sum(vc) OVER recent)::BIGINT AS vc_sum
FROM readings
WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER recent % 2 = 0
"""


def last_five(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum per sensor over sliding count windows (size 5, slide 2)."""
    readings = read_feed(spark, sf_dir, "readings")
    aggregates = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        **_count_and_sum(),
    }
    windows = count_windows(readings, ["id"], ["seq"], size=5, slide=2, **aggregates)
    return windows.select("last_seq", "id", "window_no", "first_seq", "n", "vc_sum")


def _sessions_sql(table: str, gap_ms: str, aggregates: str) -> str:
    return f"""
WITH spans AS (
    SELECT *, epoch_ms(arrival_time) AS since, since + {gap_ms} AS until
    FROM {table} WHERE {gap_ms} > 0),
flagged AS (
    SELECT *, coalesce(since > max(until) OVER (PARTITION BY id ORDER BY since, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spans)
SELECT id, min(since) AS start_ms, max(until) AS end_ms, {aggregates}
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY since, seq) AS session FROM flagged)
GROUP BY id, session
"""


READING_SESSIONS_SQL = _sessions_sql("readings", "5000", sql.COUNT_AND_SUM)


def reading_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each sensor's readings with a 5 s inactivity gap."""
    readings = read_feed(spark, sf_dir, "readings")
    aggregates = folds.count_and_sum()
    return sessions(
        readings, ["id"], "arrival_time", 5000, aggregates, tie_break=["seq"]
    )


STREAMED_SESSIONS_SQL = READING_SESSIONS_SQL


def streamed_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `reading_sessions` as a streaming job, emitting each session as soon as it closes."""
    job = Sessions(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "readings", order=F.unix_millis("arrival_time")).through(
        job
    )
    return read_appended(spark, job.output)


CONNECTION_SESSIONS_SQL = _sessions_sql(
    "keepalives", "ts::BIGINT * 1000", "count(*) AS n"
)


def connection_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute connection sessions per sensor, using each keepalive's timeout as a dynamic gap."""
    keepalives = read_feed(spark, sf_dir, "keepalives")
    timeout_ms = F.col("ts").cast("bigint") * 1000
    aggregates = {"n": folds.count()}
    return sessions(
        keepalives, ["id"], "arrival_time", timeout_ms, aggregates, tie_break=["seq"]
    )


ARRIVAL_LISTS_SQL = f"""
SELECT id, {sql.floor_to(sql.ARRIVAL_S, 10)} AS window_start, window_start + 10 AS window_end,
    count(*) AS n, {sql.MEMBERS} AS members
FROM {sql.valid_readings()} GROUP BY id, window_start
"""


def arrival_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw lines and collect the readings per sensor and 10 s arrival-time window."""
    job = ArrivalWindowLists(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    windows = KeyedTable(spark, job.output, job.keys).read()
    return windows.withColumn("members", format_pairs("members", "ts", "vc"))


ARRIVAL_SUMS_SQL = f"""
SELECT id, strftime(start, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(start + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S.%g') AS window_end, {sql.COUNT_AND_SUM}
FROM (SELECT *, make_timestamp({sql.floor_to(sql.ARRIVAL_S, 10)} * 1000000) AS start
    FROM {sql.valid_readings()})
GROUP BY id, start
"""


def arrival_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum per sensor and 10 s arrival-time window, with bounds in UTC."""
    job = ArrivalWindowSums(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    windows = KeyedTable(spark, job.output, job.keys).read()
    return windows.withColumns(
        {
            name: format_timestamp(F.timestamp_seconds(name))
            for name in WINDOW_BOUND_COLUMNS
        }
    )


GROUPS_OF_FIVE_SQL = f"""
SELECT id, window_no, max(seq) AS last_seq, {sql.MEMBERS} AS members
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 4) // 5 AS window_no
    FROM {sql.valid_readings()})
GROUP BY id, window_no HAVING count(*) = 5
"""


def groups_of_five(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw lines and emit each sensor's complete tumbling count windows (size 5)."""
    job = CountWindows(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


STREAMED_LAST_FIVE_SQL = f"""
SELECT id, row_number() OVER recent // 2 AS window_no, seq AS last_seq,
    string_agg(ts || ':' || vc, ',') OVER recent AS members
FROM {sql.valid_readings()}
WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER recent % 2 = 0
"""


def streamed_last_five(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw lines and emit each sensor's sliding count windows (size 5, slide 2)."""
    job = CountWindows(size=5, slide=2, **create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)
