"""End-to-end streaming pipelines, from source to report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sinks.tables import read_appended
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming.chains import TopicTopLevels, VisitTotals
from gaugeflow.streaming.replay import Replay, create_job_paths


def top_levels_of_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the `levels` topic and return the two most frequent levels per sliding window."""
    replay = Replay.of(
        spark, sf_dir, "topic_records", order=F.unix_millis("arrival_time")
    )
    source = Topic("levels", replay.landings[0].path)
    paths = create_job_paths(spark, "output", "rejects")
    job = TopicTopLevels(source=source, start_at="earliest", **paths)
    replay.through(job, job.subscribe(spark))
    return read_appended(spark, job.output)


def user_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return numbered sessions per user with a running total, using a 5-hour inactivity gap."""
    job = VisitTotals(**create_job_paths(spark, "output", "rejects"))
    sort_key = F.coalesce(F.unix_micros("ts"), F.lit(0))
    Replay.of(spark, sf_dir, "events", order=sort_key).through(job)
    columns = (
        "user_id",
        "visit_no",
        "first_us",
        "last_us",
        "n",
        "value_sum",
        "value_total",
    )
    return read_appended(spark, job.output).select(*columns)
