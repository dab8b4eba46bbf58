"""Feed cleaning queries and data quality reports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.parsing import parse_readings
from gaugeflow.operators.quality import (
    compare_with_controls,
    detect_clock_resets,
    detect_flatlines,
    compute_hourly_health,
)
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import read_appended, materialize
from gaugeflow.sources.feeds import read_feed
from gaugeflow.storage import Folder
from gaugeflow.streaming.ingest import DeduplicateReadings, IngestReadings
from gaugeflow.streaming.replay import Replay, create_job_paths

INGESTED_LINES_SQL = f"""
SELECT seq, id, ts, vc, NULL AS reason, NULL AS line FROM {sql.valid_readings()}
UNION ALL
SELECT seq, NULL, NULL, NULL,
    CASE WHEN field_count < 3 THEN 'short' WHEN ts IS NULL THEN 'bad_ts' ELSE 'bad_vc' END, line
FROM {sql.parsed()} WHERE ts IS NULL OR vc IS NULL
"""


def ingested_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw line as a parsed reading or as a quarantined line with a rejection reason."""
    job = IngestReadings(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    combined_df = union_optional(
        read_appended(spark, job.output), read_appended(spark, job.rejects)
    )
    return combined_df.select("seq", "id", "ts", "vc", "reason", "line")


WITHOUT_RESENDS_SQL = f"""
SELECT seq, id, ts, vc FROM {sql.with_arrival_clock("readings")}
QUALIFY coalesce(
    clock_ms - lag(clock_ms) OVER (PARTITION BY id, ts, vc ORDER BY seq) >= 60000, true)
"""


def without_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate streamed readings against those seen in the last 60 s."""
    job = DeduplicateReadings(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "readings").through(job)
    return read_appended(spark, job.output).drop("arrival_time")


HOURLY_HEALTH_SQL = f"""
WITH lines AS (SELECT *, ts IS NOT NULL AND vc IS NOT NULL AS valid FROM {sql.parsed()}),
tagged AS (
    SELECT *, ts < max(ts) FILTER (valid) OVER (ORDER BY seq) - 3 AS late,
        seq > min(seq) OVER (PARTITION BY id, ts, vc) AS resent
    FROM lines)
SELECT strftime(timezone('Asia/Shanghai', arrival_time), '%Y-%m-%d--%H') AS bucket,
    count(*) AS n_lines, count(*) FILTER (NOT valid) AS n_rejected,
    count(DISTINCT id) FILTER (valid) AS n_sensors, count(*) FILTER (valid AND late) AS n_late,
    count(*) FILTER (valid AND resent) AS n_resent
FROM tagged GROUP BY bucket
"""


def hourly_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, malformed, late and duplicate raw lines per hour."""
    parsed_df = parse_readings(read_feed(spark, sf_dir, "sensor_lines")).drop("line")
    observation = Observation()
    scratch_dir = Folder.scratch(spark, "parsed")
    parsed_df = materialize(
        parsed_df.observe(observation, F.count("*").alias("rows")), scratch_dir.path
    )
    return compute_hourly_health(parsed_df, row_count=observation.get["rows"])


GAUGE_AGREEMENT_SQL = """
SELECT id, count(*) AS n, count(diff) AS n_matched, count(*) FILTER (abs(diff) > 10) AS n_disagree,
    sum(diff) / count(diff) AS mean_diff, max(abs(diff)) AS max_abs_diff
FROM (
    SELECT m.id, m.vc::BIGINT - first(c.vc ORDER BY abs(c.ts - m.ts), c.seq) AS diff
    FROM readings m LEFT JOIN (SELECT * FROM control_readings WHERE vc IS NOT NULL) c
        ON c.id = m.id AND c.ts BETWEEN m.ts - 2 AND m.ts + 2
    WHERE m.id IS NOT NULL AND m.ts IS NOT NULL AND m.vc IS NOT NULL
    GROUP BY m.seq, m.id, m.vc)
GROUP BY id
"""


def gauge_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each main gauge with its control, reporting match counts and level differences."""
    main_df, control_df = (
        read_feed(spark, sf_dir, feed) for feed in ("readings", "control_readings")
    )
    return compare_with_controls(main_df, control_df)


STUCK_GAUGES_SQL = """
SELECT id, min(seq) AS start_seq, vc, count(*) AS n,
    epoch_ms(min(arrival_time)) AS first_ms, epoch_ms(max(arrival_time)) AS last_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq)
        - row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS spell
    FROM readings WHERE vc IS NOT NULL)
GROUP BY id, vc, spell HAVING n >= 10
"""


def stuck_gauges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return periods in which a gauge reported the same level at least ten consecutive times."""
    return detect_flatlines(read_feed(spark, sf_dir, "readings"), min_readings=10)


CLOCK_RESETS_SQL = """
SELECT seq, id, ts, lag(ts) OVER (PARTITION BY id ORDER BY seq) AS prev_ts
FROM readings WHERE ts IS NOT NULL QUALIFY ts <= prev_ts - 86400
"""


def clock_resets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings timestamped at least one day before the sensor's previous reading."""
    readings_df = read_feed(spark, sf_dir, "readings").select("seq", "id", "ts")
    return detect_clock_resets(readings_df, min_setback_s=86_400)
