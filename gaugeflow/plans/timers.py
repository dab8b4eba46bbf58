"""Timer queries based on event time, recorded arrival time and processing time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.transforms import union_feeds
from gaugeflow.operators.windows import TimeWindows, assign_windows, members
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.session import run_concurrently
from gaugeflow.sinks.tables import read_appended
from gaugeflow.sources.feeds import read_feed, stream_feed
from gaugeflow.streaming.alerts import SilenceAlerts
from gaugeflow.streaming.deadlines import ArrivalDeadlines, EventDeadlines
from gaugeflow.streaming.live_clock import (
    ProcessingTimeSessions,
    ProcessingTimeTimers,
    ProcessingTimeWindows,
)
from gaugeflow.streaming.replay import Replay, create_job_paths

EVENT_DEADLINES_SQL = f"""
WITH timers AS (
    SELECT id, {sql.floor_to("ts", 5)} + 5 AS deadline, min(seq) AS set_seq
    FROM {sql.valid_readings()} GROUP BY id, deadline),
advances AS (SELECT ts, seq FROM {sql.marked(sql.valid_readings())} WHERE mark IS NULL OR ts > mark)
SELECT id, deadline, set_seq, greatest(set_seq, seq) AS fired_seq
FROM timers ASOF JOIN advances ON deadline + 4 <= ts
"""


def event_deadlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event-time timers set for the next 5 s boundary, with the reading that fired each."""
    job = EventDeadlines(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


FOLLOW_UPS_SQL = f"""
SELECT id, epoch_ms(arrival_time) + 5000 AS deadline_ms, min(seq) AS set_seq
FROM {sql.valid_readings()}
WHERE epoch_ms(arrival_time) + 5000 <= (SELECT epoch_ms(max(arrival_time)) FROM {sql.valid_readings()})
GROUP BY id, deadline_ms
"""


def follow_ups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fired follow-up timers, each set for 5 s after a reading's arrival time."""
    job = ArrivalDeadlines(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)


SILENCES_SQL = """
WITH signs AS (
    SELECT id, epoch_ms(arrival_time) AS last_seen_ms, max(seq) AS last_seq
    FROM readings GROUP BY id, last_seen_ms)
SELECT id, last_seen_ms, last_seen_ms + 5000 AS deadline_ms, last_seq FROM signs
QUALIFY coalesce(lead(last_seen_ms) OVER (PARTITION BY id ORDER BY last_seen_ms),
    max(last_seen_ms) OVER ()) > deadline_ms
"""


def silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each time a sensor exceeded the 5 s inactivity timeout."""
    job = SilenceAlerts(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "readings", order=F.unix_millis("arrival_time")).through(
        job
    )
    return read_appended(spark, job.output)


def live_windows_and_timers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 10 s windows and 5 s timers over the sensor lines in processing time.

    Blocks until all windows and timers have fired, which takes at least 5 s.
    """
    parallelism = spark.sparkContext.defaultParallelism
    jobs = {
        "window": ProcessingTimeWindows(
            partitions=parallelism, **create_job_paths(spark, "output")
        ),
        "timer": ProcessingTimeTimers(
            partitions=parallelism, **create_job_paths(spark, "output")
        ),
    }
    lines = stream_feed(spark, sf_dir, "sensor_lines")
    run_concurrently(spark, [partial(job.finish, lines) for job in jobs.values()])
    outputs = {kind: read_appended(spark, job.output) for kind, job in jobs.items()}
    return union_feeds(outputs, "kind")


def live_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading with its processing-time session (5 s gap) and 10 s window counts.

    The replay pauses after each batch until all sessions and windows close, so it takes over 20 s.
    """
    job = ProcessingTimeSessions(
        **create_job_paths(spark, "stamps", "sessions", "windows")
    )
    Replay([read_feed(spark, sf_dir, "readings").select("seq", "id")]).through(job)
    # Wrap the join key in an array to make the joins null-safe.
    timestamped, sessions, windows = (
        read_appended(spark, path).withColumn("id", F.array("id"))
        for path in (job.stamps, job.sessions, job.windows)
    )
    distinct_times = timestamped.drop("seq").distinct()
    sliding_windows = TimeWindows(job.size_s, job.slide_s)
    counts = F.concat_ws(",", members("window_start", "n")["n"].cast("array<string>"))
    enriched = (
        assign_windows(distinct_times, F.expr("stamp_ms DIV 1000"), sliding_windows)
        .join(windows, ["id", "window_start"])
        .groupBy("id", "stamp_ms")
        .agg(counts.alias("window_counts"))
        .join(sessions, "id")
        .filter("stamp_ms BETWEEN start_ms AND end_ms")
    )
    return timestamped.join(enriched, ["id", "stamp_ms"]).selectExpr(
        "seq",
        "id[0] AS id",
        "stamp_ms",
        "start_ms",
        "end_ms",
        "n",
        "closed_ms",
        "window_counts",
    )
