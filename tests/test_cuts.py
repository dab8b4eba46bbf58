"""With default settings, jobs give the same rows for any batch split, or fail before writing."""

import math
import os
import time
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow.plans import alerts, chains, joins, quality, running, timers, user_code
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sinks.topics import read_published
from gaugeflow.sources.feeds import LINES_SCHEMA, stream_landing
from gaugeflow.sources.topics import Topic
from gaugeflow.storage import Folder
from gaugeflow.streaming.alerts import JumpAlerts, RuleAlerts
from gaugeflow.streaming.chains import VisitTotals
from gaugeflow.streaming.deadlines import ArrivalDeadlines, EventDeadlines
from gaugeflow.streaming.event_windows import TopLevels
from gaugeflow.streaming.ingest import DeduplicateReadings
from gaugeflow.streaming.joins import JoinInInterval, JoinSites
from gaugeflow.streaming.live_clock import ProcessingTimeWindows
from gaugeflow.streaming.running import (
    RunningAggregate,
    RunningHistogram,
    RunningTopLevels,
)
from gaugeflow.streaming.topics import RelayTopic, TopicWindowTotals
from gaugeflow.streaming.user_code import ProcessWithTimers
from tests import odd_feeds
from tests.helpers import (
    LandingZone,
    to_multiset,
    carried,
    parse_reading,
    make_job_paths,
    run_duckdb_query,
)

pytestmark = pytest.mark.usefixtures("small_batches")

FEEDS = odd_feeds.build()


def run_in_random_batches(spark, job, base_dir: Path, rows: list[tuple]) -> None:
    landing = LandingZone(spark, base_dir, job.feeds[0])
    splits = sorted(Random(type(job).__name__).sample(range(1, len(rows)), 3))
    for start, stop in pairwise([0, *splits, len(rows)]):
        job.catch_up(landing.add(rows[start:stop]))
    job.finish(landing.stream)


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (JumpAlerts, alerts.RECENT_LEVEL_JUMPS_SQL),
        (DeduplicateReadings, quality.WITHOUT_RESENDS_SQL),
        (ArrivalDeadlines, timers.FOLLOW_UPS_SQL),
        (RunningHistogram, running.STREAMED_HISTOGRAMS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_random_batches_with_non_monotonic_clock_match_sql(
    spark, odd_dir, tmp_path, job_type, statement
):
    job, (columns, expected) = job_type(
        **make_job_paths(tmp_path, "output")
    ), run_duckdb_query(statement, odd_dir)
    run_in_random_batches(spark, job, tmp_path, FEEDS[job.feeds[0]])
    assert to_multiset(read_appended(spark, job.output).select(columns)) == expected


def run_with_interleaved_feeds(
    spark, job, base_dir: Path, feed_order: tuple[int, ...]
) -> None:
    """Split each feed into random batches and process one batch per index in `feed_order`."""
    rng = Random(str(feed_order))
    landings = []
    batches = []
    for side, feed in enumerate(job.feeds):
        by_arrival = sorted(FEEDS[feed], key=lambda row: row[-1])
        splits = sorted(
            rng.sample(range(1, len(by_arrival)), feed_order.count(side) - 1)
        )
        landings.append(LandingZone(spark, base_dir, feed))
        batches.append(
            [by_arrival[start:stop] for start, stop in pairwise([0, *splits, None])]
        )
    streams = [landing.stream for landing in landings]
    for side in feed_order:
        landings[side].add(batches[side].pop(0))
        job.catch_up(*streams)
    job.finish(*streams)


parametrize_feed_order = pytest.mark.parametrize(
    "turns", [(0, 1, 1, 0), (1, 0, 0, 1)], ids=str
)


@parametrize_feed_order
@pytest.mark.parametrize(
    ("job_type", "statement"),
    [(RuleAlerts, alerts.RULE_ALERTS_SQL), (JoinSites, joins.SITE_PAIRS_SQL)],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_interleaved_feeds_match_sql(
    spark, odd_dir, tmp_path, job_type, statement, turns
):
    job, (columns, expected) = job_type(
        **make_job_paths(tmp_path, "output")
    ), run_duckdb_query(statement, odd_dir)
    run_with_interleaved_feeds(spark, job, tmp_path, turns)
    assert to_multiset(read_appended(spark, job.output).select(columns)) == expected


@parametrize_feed_order
def test_interval_join_routes_late_rows_of_interleaved_feeds(
    spark, odd_dir, tmp_path, turns
):
    job = JoinInInterval(
        **make_job_paths(tmp_path, "output", "left_late", "right_late")
    )
    run_with_interleaved_feeds(spark, job, tmp_path, turns)
    _, expected = run_duckdb_query(joins.MATCHES_AND_LATE_ROWS_SQL, odd_dir)
    actual = to_multiset(
        read_appended(spark, job.output).selectExpr("'match'", "left_seq", "right_seq")
    )
    actual += to_multiset(
        read_appended(spark, job.left_late).selectExpr("'left_late'", "seq", "NULL")
    )
    actual += to_multiset(
        read_appended(spark, job.right_late).selectExpr("'right_late'", "NULL", "seq")
    )
    assert actual == to_multiset(row[:3] for row in expected.elements())


def test_readings_are_buffered_until_rule_feed_catches_up(spark, tmp_path):
    lines, rules = (LandingZone(spark, tmp_path, feed) for feed in RuleAlerts.feeds)
    job = RuleAlerts(**make_job_paths(tmp_path, "output"))
    lines.add_lines("s,0,15", "s,0,21", at_ms=2000)
    job.catch_up(lines.add_lines("s,0,1", at_ms=60_000), rules.stream)
    rules.add_lines("20", at_ms=1000)
    job.catch_up(lines.stream, rules.add_lines("", at_ms=3000))
    assert to_multiset(
        read_appended(spark, job.output).select("vc", "threshold")
    ) == to_multiset([(21, 20)])
    assert job.rejected_so_far(spark) == 1


def test_out_of_order_offsets_are_processed_exactly_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "topic_records")
    source = Topic("levels", str(landing.folder))
    target = Topic("copy", str(tmp_path / "copy"))
    relay = RelayTopic(
        source=source, target=target, **make_job_paths(tmp_path / "relay")
    )
    totals = TopicWindowTotals(
        source=source, **make_job_paths(tmp_path / "totals", "output", "rejects")
    )
    for offsets in ([1, 4], [2, 3, 4], [2, 5]):
        landing.add(
            [("levels", 0, n, None, b"s,0,%d" % n, 0, True, 0) for n in offsets]
        )
        for job in (relay, totals):
            job.catch_up(job.subscribe(spark))
    copied = sorted(bytes(row.value) for row in read_published(spark, target).collect())
    assert copied == [b"s,0,%d" % n for n in range(1, 6)]
    assert to_multiset(
        KeyedTable(spark, totals.output, totals.keys).read()
    ) == to_multiset([("s", 0, 5, 15)])


def test_timer_reregistered_after_large_clock_regression_fires_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = ArrivalDeadlines(**make_job_paths(tmp_path, "output"))
    landing.add_lines("a,0,0")
    job.catch_up(landing.add_lines("b,0,0", at_ms=200_000))
    job.catch_up(landing.add_lines("a,0,0", "c,0,0"))
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(
        [("a", 5000, 1), ("c", 5000, 4)]
    )


def test_fired_timer_lookup_skips_unrelated_hourly_partitions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = EventDeadlines(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("a,1,0", "a,7201,0", "a,20000,0"))
    (first_hour_file,) = Path(job.checkpoint, "history/fired/period=0").rglob(
        "*.parquet"
    )
    first_hour_file.write_text("no longer readable")
    job.catch_up(landing.add_lines("a,7202,0", "b,7202,0"))
    fired_df = read_appended(spark, job.output).select("id", "deadline")
    assert to_multiset(fired_df) == to_multiset([("a", 5), ("a", 7205), ("b", 7205)])


@pytest.mark.parametrize("job_type", [RunningAggregate, TopLevels])
@pytest.mark.parametrize(
    ("seq", "complaint"), [(None, "not be null"), (2, "land in order")]
)
def test_null_or_out_of_order_seq_fails_before_writing(
    spark, tmp_path, job_type, seq, complaint
):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = job_type(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("s,0,1", "s,0,1"))
    with pytest.raises(StreamingQueryException, match=complaint):
        job.catch_up(landing.add([(seq, "s,0,1", 0), (9, "s,0,1", 0)]))
    assert Folder(spark, job.output).names() == ["batch=0"]


def test_finish_respects_max_files_per_batch(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = TopLevels(**make_job_paths(tmp_path, "output"))
    for i in range(3):
        landing.add_lines("s,0,1")
        os.utime(landing.folder / f"{i}.parquet", (0, time.time() - 60 + i))
    job.finish(stream_landing(spark, str(landing.folder), LINES_SCHEMA, max_files=1))
    assert len(Folder(spark, job.output).names()) == 4
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(
        [(5, 1, 1, 3), (10, 1, 1, 3)]
    )


@pytest.mark.parametrize("job_type", [RunningAggregate, RunningTopLevels])
def test_state_is_updated_only_for_keys_in_batch(spark, tmp_path, job_type):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = job_type(trigger_s=0, **make_job_paths(tmp_path, "output"))
    query = job.start(landing.add_lines(*(f"s{i},0,1" for i in range(300))))
    try:
        query.processAllAvailable()
        landing.add_lines(*(f"s{i % 5},0,1" for i in range(10)))
        query.processAllAvailable()
        (state_metrics,) = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1].stateOperators
    finally:
        query.stop()
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (300, 5)


def test_later_file_opens_new_processing_time_window(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = ProcessingTimeWindows(size_s=1, **make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("s,0,1", "s,0,2"))
    job.catch_up(landing.add_lines("s,0,4"))
    first, second = read_appended(spark, job.output).orderBy("start_ms").collect()
    assert [(row.n, row.vc_sum) for row in (first, second)] == [(2, 3), (1, 4)]
    assert first.due_ms <= first.fired_ms < second.due_ms <= second.fired_ms


def reference_follow_ups(readings: list[tuple]) -> Counter:
    clocks = {"arrival": -math.inf, "event": -math.inf}
    pending = {}
    last_levels = {}
    fired = []

    def advance_clock(clock: str, time_ms: int) -> None:
        clocks[clock] = max(clocks[clock], time_ms)
        due_keys = [key for key, timer in pending.items() if timer[3] <= clocks[key[0]]]
        fired.extend(map(pending.pop, due_keys))

    for seq, sensor, ts, level, arrival_us in readings:
        advance_clock("arrival", arrival_us // 1000)
        prev_level, stored_ms = last_levels.get(sensor, (None, -math.inf))
        prev_level = prev_level if clocks["arrival"] - stored_ms < 5000 else None
        for clock, now_ms in (("arrival", clocks["arrival"]), ("event", 1000 * ts)):
            if level > 10:
                new_timer = [clock, seq, sensor, now_ms + 5000, prev_level, 0]
                pending.setdefault((clock, sensor), new_timer)[-1] += 1
            else:
                pending.pop((clock, sensor), None)
        last_levels[sensor] = level, clocks["arrival"]
        advance_clock("event", 1000 * ts - 3001)
    return to_multiset(fired)


def test_user_defined_timers_match_reference(spark, odd_dir, tmp_path):
    readings = [row for row in FEEDS["readings"] if None not in row]
    expected = reference_follow_ups(readings)
    assert to_multiset(user_code.high_level_follow_ups(spark, odd_dir)) == expected
    job = ProcessWithTimers(
        process=user_code.HIGH_LEVEL_FOLLOW_UP_PROCESSOR,
        **make_job_paths(tmp_path, "output"),
    )
    run_in_random_batches(spark, job, tmp_path, readings)
    assert to_multiset(read_appended(spark, job.output)) == expected
    assert carried(spark, job, "contexts").count() < len({row[1] for row in readings})


def test_topic_ranking_pipeline_matches_reference(spark, odd_dir):
    records = {
        r
        for r in FEEDS["topic_records"]
        if r[0] == "levels" and r[6] and r[4] is not None
    }
    counts = defaultdict(Counter)
    last_seen_us = {}
    max_ts = -math.inf
    for record in sorted(records, key=lambda record: (record[7], *record[1:3])):
        if reading := parse_reading(record[4].decode(errors="replace")):
            _, ts, level = reading
            for end in (ts - ts % 5 + 5, ts - ts % 5 + 10):
                if (
                    record[7] - last_seen_us.get(reading, -math.inf) >= 60 * 10**6
                    and max_ts < end + 3
                ):
                    counts[end][level] += 1
            last_seen_us[reading], max_ts = record[7], max(max_ts, ts)
    expected = [
        (end, rank, *entry)
        for end, levels in counts.items()
        for rank, entry in enumerate(
            sorted(levels.items(), key=lambda e: (-e[1], e[0]))[:2], 1
        )
    ]
    assert to_multiset(chains.top_levels_of_topic(spark, odd_dir)) == to_multiset(
        expected
    )


def test_visit_sessionization_pipeline_matches_reference(spark, odd_dir, tmp_path):
    events = sorted(
        (event for event in FEEDS["events"] if event[1] is not None), key=lambda e: e[1]
    )
    visits, expected = defaultdict(list), {}
    for _, time_us, value, user in {repr(event): event for event in events}.values():
        if not visits[user] or time_us - visits[user][-1][-1][0] > 5 * 3600 * 10**6:
            visits[user].append([])
        visits[user][-1].append(
            (time_us, value if value and math.isfinite(value) else 0)
        )
    for user, user_visits in visits.items():
        sums = [sum(value for _, value in visit) for visit in user_visits]
        for visit_no, visit in enumerate(user_visits, 1):
            summary = visit[0][0], visit[-1][0], len(visit)
            expected[user, visit_no, *summary] = pytest.approx(
                (sums[visit_no - 1], sum(sums[:visit_no])), abs=1e-4
            )

    job = VisitTotals(**make_job_paths(tmp_path, "output"))
    run_in_random_batches(spark, job, tmp_path, events)
    replayed_df = chains.user_visits(spark, odd_dir)
    for actual_df in (
        replayed_df,
        read_appended(spark, job.output).select(replayed_df.columns),
    ):
        rows = actual_df.collect()
        assert len(rows) == len(expected)
        assert {row[:5]: row[5:] for row in rows} == expected
