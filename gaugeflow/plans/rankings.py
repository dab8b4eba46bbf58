"""Top-N queries for the most frequent levels per sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.text import format_pairs
from gaugeflow.operators.ranking import collect_window_rankings, top_per_window
from gaugeflow.operators.windows import TimeWindows
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.streaming.event_windows import TopLevels
from gaugeflow.streaming.replay import Replay, create_job_paths

EVENT_WINDOWS = TimeWindows(size_s=36_000, slide_s=18_000)


def top_levels(
    events: DataFrame,
    time: str = "ts",
    value: str = "value",
    windows: TimeWindows = EVENT_WINDOWS,
    top: int = 2,
) -> DataFrame:
    """Return the `top` most frequent levels (`vc`) per window.

    Accepts any DataFrame with a time column and a numeric column. The level is the floor of
    `value`; rows whose level does not fit in a 32-bit integer are dropped.
    """
    in_range = (F.col(value) >= -(2**31)) & (F.col(value) < 2**31)
    level = F.floor(value).cast("int").alias("vc")
    levels_df = events.filter(in_range).select(F.col(time).alias("time"), level)
    return top_per_window(levels_df, "time", "vc", windows, top)


TOP_EVENT_LEVELS_SQL = sql.top_two(
    "vc",
    f"""(
    SELECT floor(value)::INT AS vc,
        {sql.floor_to("epoch_us(ts)", 18_000_000_000)} // 1000000 + unnest([18000, 36000])
            AS window_end
    FROM events WHERE ts IS NOT NULL AND value >= -2147483648 AND value < 2147483648)""",
)


def top_event_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two most frequent levels in `events` per 10-hour window, sliding every 5 hours."""
    return top_levels(read_feed(spark, sf_dir, "events"))


_WINDOWED_LEVELS = f"""(
    SELECT vc, {sql.floor_to("ts", 5)} + unnest([5, 10]) AS window_end
    FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL)"""

TOP_LEVEL_REPORTS_SQL = f"""
SELECT window_end, string_agg(vc || ':' || n, ',' ORDER BY rnk) AS top_levels
FROM ({sql.top_two("vc", _WINDOWED_LEVELS)}) GROUP BY window_end
"""


def top_level_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill one report row per 10 s window, sliding every 5 s, including late readings."""
    readings_df = read_feed(spark, sf_dir, "readings")
    rankings_df = collect_window_rankings(
        top_per_window(readings_df, "ts", "vc", TimeWindows(10, 5), 2), "vc"
    )
    return rankings_df.select(
        "window_end", format_pairs("top", "vc", "n").alias("top_levels")
    )


STREAMED_TOP_LEVELS_SQL = sql.top_two(
    "vc",
    f"""(
    SELECT * FROM (SELECT vc, mark, {sql.floor_to("ts", 5)} + unnest([5, 10]) AS window_end
        FROM {sql.marked(sql.valid_readings())})
    WHERE mark IS NULL OR mark < window_end + 3)""",
)


def streamed_top_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stream's two most frequent levels per 10 s window, sliding every 5 s.

    Uses a 3 s watermark delay.
    """
    job = TopLevels(**create_job_paths(spark, "output", "rejects"))
    Replay.of(spark, sf_dir, "sensor_lines").through(job)
    return read_appended(spark, job.output)
