"""Queries that project, filter, explode, union and route rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.parsing import select_valid_rows, parse_readings
from gaugeflow.operators.transforms import expand_cases, union_feeds
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sources.feeds import read_feed, stream_feed
from gaugeflow.streaming.replay import create_job_paths
from gaugeflow.streaming.routing import (
    RouteBySensor,
    SplitEvenOdd,
    ThresholdAlerts,
    read_outputs,
)

SENSOR_IDS_SQL = "SELECT seq, id FROM readings"


def sensor_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sensor ID of each reading."""
    return read_feed(spark, sf_dir, "readings").select("seq", "id")


ONE_SENSOR_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"


def one_sensor(spark: SparkSession, sf_dir: str, sensor_id: str = "s1") -> DataFrame:
    """Return all readings for the given sensor."""
    return (
        read_feed(spark, sf_dir, "readings")
        .filter(F.col("id") == sensor_id)
        .drop("arrival_time")
    )


VALUES_BY_SENSOR_SQL = """
SELECT seq, 0 AS pos, vc::VARCHAR AS item FROM readings WHERE id = 's1'
UNION ALL SELECT seq, 0, ts::VARCHAR FROM readings WHERE id = 's2'
UNION ALL SELECT seq, 1, vc::VARCHAR FROM readings WHERE id = 's2'
"""


def values_by_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode readings into strings: the level for `s1`, and the event time and level for `s2`."""
    event_time = F.col("ts").cast("string")
    level = F.col("vc").cast("string")
    cases = [(F.col("id") == "s1", [level]), (F.col("id") == "s2", [event_time, level])]
    return expand_cases(read_feed(spark, sf_dir, "readings"), cases).select(
        "seq", "pos", "item"
    )


ALL_READINGS_SQL = f"""
SELECT 'readings' AS feed, seq, id, ts, vc FROM readings
UNION ALL SELECT 'control_readings', seq, id, ts, vc FROM control_readings
UNION ALL SELECT 'sensor_lines', seq, id, ts, vc FROM {sql.valid_readings()}
"""


def all_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both typed feeds with the valid readings of the text feed, without deduplicating."""
    feeds = {
        feed: read_feed(spark, sf_dir, feed)
        for feed in ("readings", "control_readings")
    }
    feeds["sensor_lines"] = select_valid_rows(
        parse_readings(read_feed(spark, sf_dir, "sensor_lines"))
    )
    return union_feeds(feeds).drop("arrival_time")


LEVELS_AND_TICKS_SQL = """
SELECT 'readings' AS feed, seq, vc::VARCHAR AS item FROM readings
UNION ALL SELECT 'number_lines', seq, line FROM number_lines
"""


def levels_and_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the numeric levels, cast to strings, with the `number_lines` text feed."""
    levels = read_feed(spark, sf_dir, "readings").selectExpr(
        "seq", "STRING(vc) AS item"
    )
    number_lines = read_feed(spark, sf_dir, "number_lines").selectExpr(
        "seq", "line AS item"
    )
    return union_feeds({"readings": levels, "number_lines": number_lines})


ROUTED_READINGS_SQL = f"""
SELECT seq, if(id IN ('s1', 's2'), id, 'main') AS route, id, ts, vc FROM {sql.valid_readings()}
"""


def routed_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading with the single output it was routed to: `s1`, `s2` or `main`."""
    job = RouteBySensor(**create_job_paths(spark, "output", "rejects"))
    job.finish(stream_feed(spark, sf_dir, "sensor_lines"))
    return read_outputs(spark, job.output, "route").select(
        "seq", "route", "id", "ts", "vc"
    )


EVEN_AND_ODD_SQL = f"""
SELECT if(num % 2 = 0, 'even', 'odd') AS branch, seq, num FROM {sql.valid_numbers("number_lines")}
"""


def even_and_odd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid number with the branch it was routed to: `even` or `odd`."""
    job = SplitEvenOdd(**create_job_paths(spark, "output", "rejects"))
    job.finish(stream_feed(spark, sf_dir, "number_lines"))
    return read_outputs(spark, job.output, "branch").select("branch", "seq", "num")


READINGS_AND_ALERTS_SQL = f"""
SELECT 'main' AS channel, seq, id, ts, vc FROM {sql.valid_readings()}
UNION ALL SELECT 'alert', seq, id, ts, vc FROM {sql.valid_readings()} WHERE vc > 10
"""


def readings_and_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route every reading to the main channel, and those above 10 to the alert channel as well."""
    job = ThresholdAlerts(**create_job_paths(spark, "output", "rejects"))
    job.finish(stream_feed(spark, sf_dir, "sensor_lines"))
    return read_outputs(spark, job.output, "channel").select(
        "channel", "seq", "id", "ts", "vc"
    )
