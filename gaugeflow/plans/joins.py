"""Queries that join main readings to control readings, and site labels to site tallies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.frames import union_optional
from gaugeflow.operators.joins import interval_join, prefix_columns, window_join
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.streaming.joins import (
    JoinInInterval,
    JoinInWindows,
    JoinSites,
    StateStoreJoin,
)
from gaugeflow.streaming.replay import Replay, create_job_paths

_GAUGE_FEEDS = ("readings", "control_readings")
_MAX_SALT_BUCKETS = 4096

PAIRS_IN_WINDOW_SQL = f"""
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, {sql.floor_to("l.ts", 5)} AS window_start,
    l.vc AS left_vc, r.vc AS right_vc
FROM readings l JOIN control_readings r
    ON l.id = r.id AND {sql.floor_to("l.ts", 5)} = {sql.floor_to("r.ts", 5)}
"""


def pairs_in_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join main and control readings by sensor and 5 s tumbling event-time window."""
    left_df, right_df = (read_feed(spark, sf_dir, feed) for feed in _GAUGE_FEEDS)
    joined_df = window_join(left_df, right_df, ["id"], "ts", size_s=5)
    return joined_df.select(
        "left_seq", "right_seq", "id", "window_start", "left_vc", "right_vc"
    )


def streamed_pairs_in_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `pairs_in_window` as a stream-stream join with bounded state.

    Rows more than 3 s late may go unmatched.
    """
    job = JoinInWindows(**create_job_paths(spark, "output"))
    return _replay_join(spark, Replay.of(spark, sf_dir, *_GAUGE_FEEDS), job)


PAIRS_IN_INTERVAL_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, l.ts AS left_ts, r.ts AS right_ts,
    l.vc AS left_vc, r.vc AS right_vc
FROM readings l JOIN control_readings r ON l.id = r.id AND r.ts BETWEEN l.ts - 4 AND l.ts + 2
"""


def pairs_in_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each main reading to its sensor's control readings from 4 s before to 2 s after."""
    left_df, right_df = (read_feed(spark, sf_dir, feed) for feed in _GAUGE_FEEDS)
    joined_df = interval_join(left_df, right_df, ["id"], "ts", lower=-4, upper=2)
    return joined_df.select(
        "left_seq", "right_seq", "id", "left_ts", "right_ts", "left_vc", "right_vc"
    )


MATCHES_AND_LATE_ROWS_SQL = """
WITH merged AS (
    SELECT 0 AS side, * FROM readings UNION ALL SELECT 1, * FROM control_readings),
tagged AS (
    SELECT *, coalesce(ts < max(ts) FILTER (side = 0) OVER earlier - 3
        AND ts < max(ts) FILTER (side = 1) OVER earlier - 3, false) AS late
    FROM merged WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY arrival_time, side, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT 'match' AS kind, l.seq AS left_seq, r.seq AS right_seq, l.id,
    l.ts AS left_ts, r.ts AS right_ts, l.vc AS left_vc, r.vc AS right_vc
FROM tagged l JOIN tagged r ON l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
WHERE l.side = 0 AND r.side = 1 AND NOT l.late AND NOT r.late
UNION ALL
SELECT 'left_late', seq, NULL, id, ts, NULL, vc, NULL FROM tagged WHERE late AND side = 0
UNION ALL
SELECT 'right_late', NULL, seq, id, NULL, ts, NULL, vc FROM tagged WHERE late AND side = 1
"""


def matches_and_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join streamed readings at most 2 s apart and return the matches and each side's late rows."""
    job = JoinInInterval(
        **create_job_paths(spark, "output", "left_late", "right_late", "rejects")
    )
    Replay.of(
        spark, sf_dir, *_GAUGE_FEEDS, order=F.unix_millis("arrival_time")
    ).through(job)
    result_df = read_appended(spark, job.output).selectExpr("'match' AS kind", "*")
    for side, path in (("left", job.left_late), ("right", job.right_late)):
        late_df = prefix_columns(read_appended(spark, path), side, but=["id"])
        result_df = union_optional(
            result_df, late_df.withColumn("kind", F.lit(f"{side}_late"))
        )
    return result_df


SITE_PAIRS_SQL = """
SELECT site_id, l.label AS left_label, r.label AS right_label, r.n
FROM site_labels l JOIN site_tallies r USING (site_id)
"""


def site_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner-join the site label and tally streams on `site_id`, regardless of arrival order."""
    arrival_ms = F.unix_millis("arrival_time")
    replay = Replay.of(spark, sf_dir, "site_labels", "site_tallies", order=arrival_ms)
    return _replay_join(spark, replay, JoinSites(**create_job_paths(spark, "output")))


def _replay_join(spark: SparkSession, replay: Replay, job: StateStoreJoin) -> DataFrame:
    replay.through(
        job.tuned_to(*replay.tables, ways=min(4 * replay.partitions, _MAX_SALT_BUCKETS))
    )
    return read_appended(spark, job.output)
