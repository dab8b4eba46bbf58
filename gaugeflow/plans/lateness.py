"""Event-time windows over out-of-order data: on-time results, late updates and dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.lateness import audit_lateness, sweep_settings
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.streaming.event_windows import (
    EventWindows,
    LateReadings,
    OrderedFeedWindows,
    ParityWindows,
    WindowRevisions,
)
from gaugeflow.streaming.replay import Replay, create_job_paths

SWEPT_DELAYS_S = [0, 1, 3, 5, 10, 30]
SWEPT_LATENESSES_S = [0, 5, 60]

_READINGS_WITH_HIGH_WATER_MARK = sql.marked(sql.valid_readings())

LATENESS_AUDIT_SQL = f"""
SELECT seq, id, ts, mark * 1000 - 3001 AS watermark_ms,
    greatest(mark - ts, 0) AS behind_s, behind_s > 3 AS late
FROM {sql.marked("readings")}
"""


def lateness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's watermark at arrival and event-time lag, for a 3 s watermark delay."""
    return audit_lateness(
        read_feed(spark, sf_dir, "readings").select("seq", "id", "ts"), disorder_s=3
    )


DELAY_SWEEP_SQL = f"""
SELECT delay_s, lateness_s,
    count(seq) FILTER (mark IS NULL OR mark < window_start + 10 + delay_s) AS n_on_time,
    count(seq) FILTER (mark >= window_start + 10 + delay_s
        AND mark < window_start + 10 + delay_s + lateness_s) AS n_late,
    count(seq) FILTER (mark >= window_start + 10 + delay_s + lateness_s) AS n_dropped
FROM (SELECT delay_s, unnest({SWEPT_LATENESSES_S}) AS lateness_s
    FROM (SELECT unnest({SWEPT_DELAYS_S}) AS delay_s))
LEFT JOIN {sql.marked("readings")} ON true
GROUP BY delay_s, lateness_s
"""


def delay_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time, late and dropped readings for 10 s windows.

    Returns one row per combination of watermark delay and allowed lateness.
    """
    readings_df = read_feed(spark, sf_dir, "readings")
    return sweep_settings(readings_df, 10, SWEPT_DELAYS_S, SWEPT_LATENESSES_S)


EVENT_WINDOWS_SQL = f"""
SELECT id, window_start, window_start + 10 AS window_end, count(*) AS n, {sql.MEMBERS} AS members
FROM {_READINGS_WITH_HIGH_WATER_MARK} WHERE mark IS NULL OR mark < window_start + 13 GROUP BY id, window_start
"""


def event_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group readings by sensor into 10 s event-time windows with a 3 s watermark delay."""
    job = EventWindows(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


WINDOW_REVISIONS_SQL = f"""
SELECT id, window_start, revision, max(n) AS n, last(vc_sum ORDER BY seq)::BIGINT AS vc_sum,
    max(seq) AS last_seq
FROM (
    SELECT *, count(*) FILTER (mark >= window_start + 13) OVER so_far AS revision,
        count(*) OVER so_far AS n, sum(vc) OVER so_far AS vc_sum
    FROM {_READINGS_WITH_HIGH_WATER_MARK} WHERE mark IS NULL OR mark < window_start + 18
    WINDOW so_far AS (PARTITION BY id, window_start ORDER BY seq))
GROUP BY id, window_start, revision
"""


def window_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial result of each 10 s window, plus a revision for each late reading.

    Uses a 3 s watermark delay and 5 s of allowed lateness.
    """
    job = WindowRevisions(**create_job_paths(spark, "output", "late", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


TOO_LATE_READINGS_SQL = f"""
SELECT seq, id, ts, vc, window_start, mark * 1000 - 3001 AS watermark_ms
FROM {_READINGS_WITH_HIGH_WATER_MARK} WHERE mark >= window_start + 18
"""


def too_late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings that arrived after their window's allowed lateness had expired."""
    job = LateReadings(**create_job_paths(spark, "output", "late", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.late).drop("arrival_time")


ORDERED_FEED_WINDOWS_SQL = f"""
SELECT id, window_start, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
    (sum(vc) FILTER (kept))::BIGINT AS vc_sum
FROM (SELECT *, mark IS NULL OR mark < window_start + 10 AS kept
    FROM {sql.marked("control_readings")})
GROUP BY id, window_start
"""


def ordered_feed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the control feed in 10 s windows with no watermark delay, counting dropped rows."""
    job = OrderedFeedWindows(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "control_readings").through(job)
    return KeyedTable(spark, job.output, job.keys).read()


PARITY_WINDOWS_SQL = f"""
WITH ticks AS (
    SELECT seq, num, abs(num % 2) AS parity, epoch_ms(arrival_time) AS now_ms,
        {sql.floor_to("num::BIGINT", 10)} AS window_start
    FROM {sql.valid_numbers("number_lines")}),
progressed AS (
    SELECT *, least(
        if(now_ms - last_value(if(parity = 0, now_ms, NULL) IGNORE NULLS) OVER so_far < 5000,
            max(num) FILTER (parity = 0) OVER so_far, NULL),
        if(now_ms - last_value(if(parity = 1, now_ms, NULL) IGNORE NULLS) OVER so_far < 5000,
            max(num) FILTER (parity = 1) OVER so_far, NULL)) AS progress
    FROM ticks WINDOW so_far AS (ORDER BY seq))
SELECT parity, window_start, count(*) FILTER (past IS NULL OR past < 10) AS n_on_time,
    count(*) FILTER (past BETWEEN 10 AND 14) AS n_late, count(*) FILTER (past >= 15) AS n_dropped
FROM (SELECT *, max(progress) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - window_start AS past FROM progressed)
GROUP BY parity, window_start
"""


def parity_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks from two sources (even and odd) per 10 s window.

    The watermark is the minimum across sources, excluding any that has been idle for 5 s.
    """
    job = ParityWindows(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "number_lines").through(job)
    return KeyedTable(spark, job.output, job.keys).read()
