"""Example queries for the operators that run user-defined Python functions."""

import operator
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.alerts import DEFAULT_THRESHOLD
from gaugeflow.operators.dead_band import make_dead_band_process
from gaugeflow.operators.keyed_process import process_by_key
from gaugeflow.operators.user_code import (
    Aggregator,
    aggregate_with,
    flat_map,
    map_with_lifecycle,
)
from gaugeflow.operators.windows import TimeWindows, assign_windows
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import read_appended, materialize
from gaugeflow.sources.feeds import READINGS_SCHEMA, read_feed, stream_landing
from gaugeflow.storage import Folder
from gaugeflow.streaming.replay import Replay, create_job_paths
from gaugeflow.streaming.user_code import (
    ARRIVAL,
    EVENT,
    KeyContext,
    ProcessByKey,
    ProcessWithTimers,
    TimerProcessor,
    Timer,
    TimerContext,
)

FOLLOW_UP_MS = 5000


def raised_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Increment each level by one and attach the task index captured by the setup hook."""
    result = map_with_lifecycle(
        "vc",
        set_up=lambda task_index: {"task_index": task_index},
        apply=lambda state, level: (
            None if level is None else level + 1,
            state["task_index"],
        ),
        clean_up=dict.clear,
        result_type="mapped bigint, task_index int",
    )
    readings = read_feed(spark, sf_dir, "readings")
    return readings.withColumn("result", result).select("seq", "result.*")


TAGGED_VALUES_SQL = """
SELECT seq, 0 AS pos, 's1' AS tag, vc::VARCHAR AS item FROM readings WHERE id = 's1'
UNION ALL SELECT seq, 0, 's2', ts::VARCHAR FROM readings WHERE id = 's2'
UNION ALL SELECT seq, 1, 's2', vc::VARCHAR FROM readings WHERE id = 's2'
UNION ALL SELECT seq, CASE id WHEN 's1' THEN 1 WHEN 's2' THEN 2 ELSE 0 END, 'alert', vc::VARCHAR
FROM readings WHERE vc > 10
"""


def _tag_values(reading: tuple) -> Iterator[tuple[str, int | None]]:
    if reading.id == "s2":
        yield reading.id, reading.ts
    if reading.id in ("s1", "s2"):
        yield reading.id, reading.vc
    if reading.vc is not None and reading.vc > DEFAULT_THRESHOLD:
        yield "alert", reading.vc


def tagged_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat-map readings to values tagged `s1`, `s2` or `alert`, partitioning the output by tag."""
    readings = read_feed(spark, sf_dir, "readings").drop("arrival_time")
    values = flat_map(readings, _tag_values, "tag string, item bigint", keep=["seq"])
    partitioned = materialize(
        values, Folder.scratch(spark, "tagged").path, partition_by=["tag"]
    )
    return partitioned.withColumn("item", F.col("item").cast("string"))


REPORT_MOVES_PROCESSOR = make_dead_band_process(band=10)


def reported_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report a sensor's level whenever it differs from the last reported level by more than 10."""
    readings = read_feed(spark, sf_dir, "readings").select("seq", "id", "vc")
    reports = process_by_key(readings, ["id"], ["seq"], REPORT_MOVES_PROCESSOR)
    return reports.withColumnRenamed("output_no", "report_no")


def streamed_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `reported_moves` as a streaming job, preserving state across a restart."""
    job = ProcessByKey(
        process=REPORT_MOVES_PROCESSOR, **create_job_paths(spark, "output")
    )
    Replay([read_feed(spark, sf_dir, "readings").select("seq", "id", "vc")]).through(
        job
    )
    return read_appended(spark, job.output).withColumnRenamed("output_no", "report_no")


def _update_level_timers(context: KeyContext, reading: tuple) -> list[tuple]:
    if reading.vc > DEFAULT_THRESHOLD:
        pending_domains = {timer.clock for timer in context.timers}
        for time_domain, now_ms in (
            (ARRIVAL, context.arrival_ms),
            (EVENT, 1000 * reading.ts),
        ):
            if time_domain not in pending_domains:
                note = {"set_seq": reading.seq, "prev_vc": context.state, "n": 0}
                context.timers[Timer(time_domain, now_ms + FOLLOW_UP_MS)] = note
        for note in context.timers.values():
            note["n"] += 1
    else:
        context.timers.clear()
    context.state = reading.vc
    return []


def _emit_follow_up(context: TimerContext, timer: Timer, note: dict) -> Iterator[tuple]:
    yield timer.clock, note["set_seq"], *context.key, timer.deadline_ms, note[
        "prev_vc"
    ], note["n"]


HIGH_LEVEL_FOLLOW_UP_PROCESSOR = TimerProcessor(
    _update_level_timers,
    _emit_follow_up,
    "clock string, set_seq bigint, id string, deadline_ms bigint, prev_vc int, n bigint",
    lifetime_ms=FOLLOW_UP_MS,
)


def high_level_follow_ups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return threshold breaches that did not clear within 5 s, by arrival time and by event time.

    Each row includes the previous level, unless its state had expired, and the number of readings
    received before the timer fired.
    """
    job = ProcessWithTimers(
        process=HIGH_LEVEL_FOLLOW_UP_PROCESSOR, **create_job_paths(spark, "output")
    )
    replay = Replay.of(spark, sf_dir, "readings")
    readings = stream_landing(spark, replay.landings[0].path, READINGS_SCHEMA)
    replay.through(job, readings.dropna(subset=["id", "ts", "vc"]))
    return read_appended(spark, job.output)


TEXT_TOTAL_AGGREGATOR = Aggregator(
    start=int,
    add=lambda acc, level: acc + (level or 0),
    merge=operator.add,
    finish=str,
    result_type="string",
)

TEXT_TOTALS_SQL = f"""
SELECT id, {sql.floor_to(sql.ARRIVAL_S, 10)} AS window_start, count(*) AS n,
    coalesce(sum(vc), 0)::VARCHAR AS total_text
FROM readings GROUP BY id, window_start
"""


def text_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum levels per sensor and 10 s arrival-time window with an aggregator that returns a string."""
    readings = read_feed(spark, sf_dir, "readings")
    windowed = assign_windows(readings, F.unix_seconds("arrival_time"), TimeWindows(10))
    totals = aggregate_with(
        windowed, ["id", "window_start"], "vc", TEXT_TOTAL_AGGREGATOR
    )
    return totals.selectExpr("id", "window_start", "n", "result AS total_text")
