"""Command-line interface: `python -m gaugeflow COMMAND --help`.

Each streaming job is exposed as a subcommand, with options generated from its dataclass fields.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import MISSING, Field, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.windows import TimeWindows
from gaugeflow.plans.estimates import backtest_early_warning
from gaugeflow.plans.rankings import EVENT_WINDOWS, top_levels
from gaugeflow.plans.repair import merge_late_rows, publish_windows
from gaugeflow.plans.words import count_words_in_files
from gaugeflow.session import build_session
from gaugeflow.sinks.compaction import compact_archive
from gaugeflow.sinks.database import Database
from gaugeflow.sources.feeds import (
    READINGS_SCHEMA,
    FEED_SCHEMAS,
    read_landing,
    stream_landing,
)
from gaugeflow.sources.sequence import generate_lines
from gaugeflow.sources.text_files import stream_lines
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming import (
    alerts,
    arrival_windows,
    chains,
    deadlines,
    delivery,
    event_windows,
    ingest,
    joins,
    live_clock,
    routing,
    running,
    topics,
    words,
)
from gaugeflow.streaming.job import Job, MicroBatchJob

DEFAULT_COMMAND = "top-values"

JOBS: dict[str, type[Job]] = {
    "receive-lines": ingest.ReceiveLines,
    "ingest-readings": ingest.IngestReadings,
    "drop-resends": ingest.DeduplicateReadings,
    "route-by-sensor": routing.RouteBySensor,
    "split-even-odd": routing.SplitEvenOdd,
    "running-word-count": words.RunningWordCount,
    "word-totals": words.WordTotals,
    "trending-words": words.TrendingWords,
    "frequent-words": words.FrequentWords,
    "running-totals": running.RunningAggregate,
    "running-average": running.RunningAverage,
    "running-top-levels": running.RunningTopLevels,
    "running-histogram": running.RunningHistogram,
    "count-windows": running.CountWindows,
    "sensor-state": running.SensorState,
    "top-levels": event_windows.TopLevels,
    "event-windows": event_windows.EventWindows,
    "window-revisions": event_windows.WindowRevisions,
    "late-readings": event_windows.LateReadings,
    "ordered-feed-windows": event_windows.OrderedFeedWindows,
    "parity-windows": event_windows.ParityWindows,
    "arrival-window-sums": arrival_windows.ArrivalWindowSums,
    "arrival-window-lists": arrival_windows.ArrivalWindowLists,
    "sessions": arrival_windows.Sessions,
    "live-windows": live_clock.ProcessingTimeWindows,
    "live-timers": live_clock.ProcessingTimeTimers,
    "live-sessions": live_clock.ProcessingTimeSessions,
    "visit-totals": chains.VisitTotals,
    "threshold-alerts": routing.ThresholdAlerts,
    "jump-alerts": alerts.JumpAlerts,
    "rule-alerts": alerts.RuleAlerts,
    "silence-alerts": alerts.SilenceAlerts,
    "event-deadlines": deadlines.EventDeadlines,
    "arrival-deadlines": deadlines.ArrivalDeadlines,
    "join-sites": joins.JoinSites,
    "join-in-windows": joins.JoinInWindows,
    "join-in-interval": joins.JoinInInterval,
    "ingest-topic": topics.IngestTopic,
    "topic-readings": topics.TopicReadings,
    "topic-top-levels": chains.TopicTopLevels,
    "relay-topic": topics.RelayTopic,
    "topic-window-totals": topics.TopicWindowTotals,
    "partition-counts": topics.PartitionCounts,
    "topic-progress": topics.TopicProgress,
    "publish-lines": topics.PublishLines,
    "archive-lines": delivery.ArchiveLines,
    "load-database": delivery.LoadDatabase,
}

_TOPIC_CONSUMER_JOBS = (topics.ConsumerJob, chains.TopicTopLevels)


def _int_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


_OPTION_BY_FIELD_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": _int_or_none},
    bool: {"action": "store_true"},
    tuple[str, ...]: {"nargs": "*"},
    Topic: {"type": Topic.parse, "metavar": "NAME@LOCATION"},
}


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_COMMAND)
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or build_session(options.command), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gaugeflow", epilog=f"The default is {DEFAULT_COMMAND}."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: object, *path_options: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True)
        return subparser

    top_parser = add_command(
        DEFAULT_COMMAND, _run_top_values, top_levels, "input", "output"
    )
    top_parser.add_argument("--time", default="ts")
    top_parser.add_argument("--value", default="value")
    top_parser.add_argument("--size-s", type=int, default=EVENT_WINDOWS.size_s)
    top_parser.add_argument("--slide-s", type=int, default=EVENT_WINDOWS.slide_s)
    top_parser.add_argument("--top", type=int, default=2)
    add_command(
        "count-words", _run_count_words, count_words_in_files, "input", "output"
    )
    generate_parser = add_command(
        "generate-lines", _run_generate_lines, generate_lines, "output", "checkpoint"
    )
    generate_parser.add_argument("--count", type=int, required=True)
    generate_parser.add_argument("--rows-per-second", type=int, default=10)
    add_command(
        "publish-windows",
        _run_publish_windows,
        publish_windows,
        "input",
        "windows",
        "late",
    )
    add_command(
        "merge-late-rows", _run_merge_late_rows, merge_late_rows, "windows", "late"
    )
    add_command(
        "compact-archive", _run_compact_archive, compact_archive, "input", "output"
    )
    add_command(
        "early-warning", _run_early_warning, backtest_early_warning, "input", "output"
    )
    for name, job_type in JOBS.items():
        _add_job_options(
            add_command(name, partial(_run_job, job_type), job_type), job_type
        )
    return parser


def _run_top_values(spark: SparkSession, options: argparse.Namespace) -> None:
    events_df = spark.read.parquet(options.input)
    windows = TimeWindows(options.size_s, options.slide_s)
    top_df = top_levels(events_df, options.time, options.value, windows, options.top)
    top_df.write.parquet(options.output)


def _run_count_words(spark: SparkSession, options: argparse.Namespace) -> None:
    count_words_in_files(spark, options.input, options.output)


def _run_generate_lines(spark: SparkSession, options: argparse.Namespace) -> None:
    limits = options.count, options.rows_per_second
    generate_lines(spark, options.output, options.checkpoint, *limits)


def _run_publish_windows(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_windows(
        read_landing(spark, options.input, READINGS_SCHEMA),
        options.windows,
        options.late,
    )


def _run_merge_late_rows(spark: SparkSession, options: argparse.Namespace) -> None:
    merge_late_rows(spark, options.windows, options.late)


def _run_compact_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    compact_archive(spark, options.input, options.output)


def _run_early_warning(spark: SparkSession, options: argparse.Namespace) -> None:
    risks_df = backtest_early_warning(
        read_landing(spark, options.input, READINGS_SCHEMA), options.output
    )
    risks_df.write.parquet(f"{options.output}/risks")


def _get_option_fields(job_type: type[Job]) -> list[Field]:
    return [field for field in fields(job_type) if field.type in _OPTION_BY_FIELD_TYPE]


def _reads_typed_files(job_type: type[Job]) -> bool:
    return not issubclass(job_type, (*_TOPIC_CONSUMER_JOBS, ingest.ReceiveLines))


def _add_job_options(subparser: argparse.ArgumentParser, job_type: type[Job]) -> None:
    modes = ["live", "catch-up", "finish"]
    if not issubclass(job_type, _TOPIC_CONSUMER_JOBS):
        metavars = tuple(feed.upper() for feed in job_type.feeds)
        subparser.add_argument(
            "--input", required=True, nargs=len(metavars), metavar=metavars
        )
    if _reads_typed_files(job_type):
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "json"]
        )
        subparser.add_argument(
            "--schema", help="of the first input: a feed's name, or columns as DDL"
        )
        subparser.add_argument(
            "--max-files", type=int, help="per micro-batch; default: no limit"
        )
        if (
            issubclass(job_type, MicroBatchJob)
            and job_type is not live_clock.ProcessingTimeSessions
        ):
            modes.append("batch")
    subparser.add_argument(
        "--mode", choices=modes, default="live", help="default: live"
    )
    for field in _get_option_fields(job_type):
        option_kwargs = dict(_OPTION_BY_FIELD_TYPE[field.type])
        if field.default is MISSING:
            option_kwargs.update(required=True)
        else:
            option_kwargs.update(default=field.default, help="default: %(default)s")
        subparser.add_argument(f"--{field.name.replace('_', '-')}", **option_kwargs)


def _run_job(
    job_type: type[Job], spark: SparkSession, options: argparse.Namespace
) -> None:
    job_kwargs = {
        field.name: getattr(options, field.name)
        for field in _get_option_fields(job_type)
    }
    if job_type is delivery.LoadDatabase:
        job_kwargs["database"] = Database.of_session(spark)
    job = job_type(**job_kwargs)
    inputs = _read_inputs(job, spark, options)
    match options.mode:
        case "live":
            job.start(*inputs)
            spark.streams.awaitAnyTermination()
        case "catch-up":
            job.catch_up(*inputs)
        case "finish":
            job.finish(*inputs)
        case "batch":
            job.run_batch(*inputs)


def _read_inputs(
    job: Job, spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    if isinstance(job, _TOPIC_CONSUMER_JOBS):
        return [job.subscribe(spark)]
    if isinstance(job, ingest.ReceiveLines):
        return [stream_lines(spark, *options.input)]
    read_stream = partial(stream_landing, max_files=options.max_files)
    read = read_landing if options.mode == "batch" else read_stream
    schemas = options.schema or job.feeds[0], *job.feeds[1:]
    return [
        read(spark, path, FEED_SCHEMAS.get(schema, schema), options.format)
        for path, schema in zip(options.input, schemas)
    ]
