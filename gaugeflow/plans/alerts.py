"""Alert queries for level jumps, dynamic thresholds and sustained high levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.alerts import (
    filter_above_threshold,
    sessionize_alerts,
    jumps,
    detect_sustained_highs,
)
from gaugeflow.operators.parsing import select_valid_rows, parse_numbers
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import read_appended, materialize
from gaugeflow.sources.feeds import read_feed
from gaugeflow.storage import Folder
from gaugeflow.streaming.alerts import JumpAlerts, RuleAlerts
from gaugeflow.streaming.replay import Replay, create_job_paths

LEVEL_JUMPS_SQL = """
SELECT seq, id, ts, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
FROM readings WHERE vc IS NOT NULL QUALIFY abs(vc::BIGINT - prev_vc) > 10
"""


def level_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings that differ from the sensor's previous reading by more than 10."""
    return jumps(read_feed(spark, sf_dir, "readings")).drop("arrival_time")


RECENT_LEVEL_JUMPS_SQL = f"""
SELECT seq, id, ts, vc,
    if(clock_ms - lag(clock_ms) OVER sensor < 5000, lag(vc) OVER sensor, 0) AS prev_vc
FROM {sql.with_arrival_clock(sql.valid_readings())} WINDOW sensor AS (PARTITION BY id ORDER BY seq)
QUALIFY abs(vc::BIGINT - prev_vc) > 10
"""


def recent_level_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect level jumps in the stream of raw lines, with a 5 s state TTL per sensor."""
    job = JumpAlerts(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


def _rule_violations_sql(readings_sql: str) -> str:
    return f"""(
    SELECT r.*, coalesce(rule.num, 10) AS threshold, rule.seq AS rule_seq
    FROM {readings_sql} r ASOF LEFT JOIN (
        SELECT arrival_time, max(seq) AS seq, arg_max(num, seq) AS num
        FROM {sql.valid_numbers("threshold_rules")} GROUP BY arrival_time
    ) rule ON r.arrival_time >= rule.arrival_time
    WHERE vc > coalesce(rule.num, 10))"""


RULE_ALERTS_SQL = f"""
SELECT seq, id, ts, vc, threshold, rule_seq FROM {_rule_violations_sql(sql.valid_readings())}
"""


def rule_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streamed readings that exceed the rule feed's threshold as of their arrival time."""
    job = RuleAlerts(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, *job.feeds, order=F.unix_millis("arrival_time")).through(
        job
    )
    return read_appended(spark, job.output)


ALERT_EPISODES_SQL = f"""
WITH flagged AS (
    SELECT id, seq, vc, epoch_ms(arrival_time) AS ms,
        coalesce(ms - lag(ms) OVER (PARTITION BY id ORDER BY ms, seq) > 5000, true) AS opens
    FROM {_rule_violations_sql("readings")})
SELECT id, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS n, max(vc) AS peak_vc
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ms, seq) AS episode FROM flagged)
GROUP BY id, episode
"""


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check historical readings against point-in-time thresholds and sessionize the alerts."""
    rules_df = select_valid_rows(
        parse_numbers(read_feed(spark, sf_dir, "threshold_rules"))
    )
    alerts_df = filter_above_threshold(
        read_feed(spark, sf_dir, "readings").drop("ts"), rules_df
    )
    return sessionize_alerts(
        materialize(alerts_df, Folder.scratch(spark, "alerts").path)
    )


SUSTAINED_ALERTS_SQL = """
WITH measured AS (SELECT * FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (vc <= 10) OVER sensor AS spell, lead(ts) OVER sensor AS next_ts
    FROM measured WINDOW sensor AS (PARTITION BY id ORDER BY ts, seq))
SELECT first(seq ORDER BY ts, seq) AS start_seq, id, min(ts) + 5 AS deadline,
    last(next_ts ORDER BY ts, seq) AS cleared_ts, count(*) AS n, max(vc) AS peak_vc
FROM numbered WHERE vc > 10 GROUP BY id, spell
HAVING (cleared_ts IS NULL OR cleared_ts > deadline)
    AND (SELECT max(ts) FROM measured) >= deadline + 4
"""


def sustained_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return periods in which a sensor's level stayed above 10 for 5 s of event time."""
    return detect_sustained_highs(read_feed(spark, sf_dir, "readings"))
