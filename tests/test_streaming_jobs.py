"""Tests for the output and retained state of streaming jobs as input arrives."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.lateness import with_event_time
from gaugeflow.operators.windows import TimeWindows, aggregate_windows, sessions
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sinks.topics import read_published
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming.alerts import JumpAlerts, RuleAlerts, SilenceAlerts
from gaugeflow.streaming.deadlines import EventDeadlines
from gaugeflow.streaming.event_windows import ParityWindows, TopLevels, WindowRevisions
from gaugeflow.streaming.ingest import DeduplicateReadings, IngestReadings
from gaugeflow.streaming.joins import JoinInInterval, JoinInWindows
from gaugeflow.streaming.topics import RelayTopic
from tests.helpers import LandingZone, to_multiset, carried, make_job_paths

pytestmark = pytest.mark.usefixtures("small_batches")


def read_output_rows(spark, path: str, *columns: str) -> list[tuple]:
    return sorted(
        to_multiset(read_appended(spark, path).select(*columns or "*")).elements()
    )


def make_reading(
    seq: int, sensor: str, event_time_s: int | None, arrival_s: float = 0
) -> tuple:
    return seq, sensor, event_time_s, 1, int(arrival_s * 10**6)


def test_ranking_is_written_when_window_closes(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = TopLevels(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("a,1,7", "b,7,9"))
    assert read_output_rows(spark, job.output) == []
    job.catch_up(landing.add_lines("a,8,9", "b,2,7"))
    assert read_output_rows(spark, job.output) == [(5, 1, 7, 1)]
    assert {row.window_end for row in carried(spark, job, "open").collect()} == {10, 15}

    for _ in range(2):
        job.finish(landing.stream)
        assert read_output_rows(spark, job.output)[1:] == [
            (10, 1, 7, 2),
            (10, 2, 9, 2),
            (15, 1, 9, 2),
        ]
    with pytest.raises(ValueError, match="finished"):
        job.catch_up(landing.stream)
    with pytest.raises(StreamingQueryException, match="finished"):
        job.finish(landing.add_lines("a,9,9"))


def test_window_revisions_continue_across_restarts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = WindowRevisions(**make_job_paths(tmp_path, "output", "late"))
    for event_times in ([1, 5, 10, 11], [8, 9, 13, 4], [14, 6, 18, 2]):
        job.catch_up(landing.add_lines(*(f"s1,{ts},1" for ts in event_times)))
    revisions = read_output_rows(spark, job.output, "window_start", "revision", "n")
    assert revisions == [(0, 0, 4), (0, 1, 5), (0, 2, 6)]
    assert read_output_rows(spark, job.late, "ts", "watermark_ms") == [(2, 14_999)]
    assert [row.window_start for row in carried(spark, job, "open").collect()] == [10]


def test_windows_close_while_a_sender_is_idle(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "number_lines")
    job = ParityWindows(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("1", "2", "40"))
    assert to_multiset(KeyedTable(spark, job.output, job.keys).read()) == to_multiset(
        []
    )
    job.catch_up(landing.add_lines("42", at_ms=5000))
    closed_windows = to_multiset(KeyedTable(spark, job.output, job.keys).read())
    assert closed_windows == to_multiset([(0, 0, 1, 0, 0), (1, 0, 1, 0, 0)])


def test_timer_with_custom_deadline_fires_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = EventDeadlines(
        deadline="if(vc > 0, 5, NULL)", **make_job_paths(tmp_path, "output")
    )
    for lines in (["a,1,1", "a,8,1"], ["b,9,0"], ["a,2,1", "c,3,1"]):
        job.catch_up(landing.add_lines(*lines))
    assert read_output_rows(spark, job.output) == [("a", 5, 1, 3), ("c", 5, 5, 5)]
    assert carried(spark, job, "pending").isEmpty()


def test_timer_can_be_cancelled_until_due(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    rules = {"deadline": "if(vc > 0, 5, NULL)", "cancel": "if(vc < 0, 5, NULL)"}
    job = EventDeadlines(**rules, **make_job_paths(tmp_path, "output"))
    job.catch_up(
        landing.add_lines("again,1,1", "gone,1,1", "just,1,1", "kept,1,1", "again,2,-1")
    )
    job.catch_up(landing.add_lines("gone,2,-1", "again,3,1", "just,9,-1", "kept,9,-1"))
    assert read_output_rows(spark, job.output) == [
        ("again", 5, 7, 8),
        ("kept", 5, 4, 8),
    ]


def test_reading_from_another_sensor_triggers_inactivity_alert(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "readings")
    job = SilenceAlerts(**make_job_paths(tmp_path, "output"))
    job.catch_up(
        landing.add(
            [
                make_reading(1, "quiet", 0),
                make_reading(2, "b", 0),
                make_reading(3, "c", 0, 5),
            ]
        )
    )
    job.catch_up(
        landing.add([make_reading(4, "b", 0, 5), make_reading(5, "c", 0, 5.001)])
    )
    assert read_output_rows(spark, job.output) == [("quiet", 0, 5000, 1)]


def test_expired_level_and_deduplication_state_is_evicted(spark, tmp_path):
    alerts_job = JumpAlerts(**make_job_paths(tmp_path / "jumps", "output"))
    lines = [(1, "old,0,1", 0), (2, "recent,0,1", 1000), (3, "new,0,1", 5 * 10**6)]
    alerts_job.catch_up(LandingZone(spark, tmp_path, "sensor_lines").add(lines))
    assert {row.id for row in carried(spark, alerts_job, "levels").collect()} == {
        "recent",
        "new",
    }

    dedup_job = DeduplicateReadings(**make_job_paths(tmp_path / "resends", "output"))
    readings = [
        make_reading(1, "old", 0),
        make_reading(2, "recent", 0, 0.001),
        make_reading(3, "new", 0, 60),
    ]
    dedup_job.catch_up(LandingZone(spark, tmp_path, "readings").add(readings))
    assert {row.id for row in carried(spark, dedup_job, "recent").collect()} == {
        "recent",
        "new",
    }


def test_running_job_applies_rule_that_arrives_after_its_readings(spark, tmp_path):
    lines, rules = (LandingZone(spark, tmp_path, feed) for feed in RuleAlerts.feeds)
    job = RuleAlerts(
        trigger_s=0,
        patience_ms=10_000,
        **make_job_paths(tmp_path, "output", "rejects", "late_rules"),
    )
    lines.add([(1, "s1,0,11", 10**6), (2, "s1,0,15", 2 * 10**6)])
    query = job.start(lines.stream, rules.stream)
    try:
        query.processAllAvailable()
        rules.add_lines("5", "20", "high", at_ms=2000)
        query.processAllAvailable()
        lines.add([(3, "s1,0,25", 3 * 10**6), (4, "s1,0,99", 60 * 10**6)])
        query.processAllAvailable()
    finally:
        query.stop()
    alerts = read_output_rows(spark, job.output, "vc", "threshold", "rule_seq")
    assert alerts == [(11, 10, None), (25, 20, 2)]
    assert read_output_rows(spark, job.rejects, "feed", "line") == [("rules", "high")]
    assert [
        path.name for path in Path(job.checkpoint, "carried/waiting").iterdir()
    ] == ["2"]
    job.catch_up(lines.stream, rules.add_lines("30", at_ms=2500))
    assert read_output_rows(spark, job.late_rules, "num") == [(30,)]


def test_interval_join_waits_for_lagging_feed_and_evicts_expired_rows(spark, tmp_path):
    left, right = (LandingZone(spark, tmp_path, feed) for feed in JoinInInterval.feeds)
    job = JoinInInterval(
        **make_job_paths(tmp_path, "output", "left_late", "right_late", "rejects")
    )
    leading_rows = [
        make_reading(1, "s", 10, 1),
        make_reading(2, "s", 50, 3),
        make_reading(3, "s", 11, 5),
    ]
    job.catch_up(
        left.add(
            [*leading_rows, make_reading(4, "s", None, 6), make_reading(5, "s", 90, 9)]
        ),
        right.stream,
    )
    lagging_rows = [
        make_reading(1, "s", 12, 2),
        make_reading(2, "s", 49, 4),
        make_reading(3, "s", 51, 8),
    ]
    job.catch_up(left.stream, right.add(lagging_rows))
    assert read_output_rows(spark, job.output, "left_ts", "right_ts") == [
        (10, 12),
        (50, 49),
    ]
    assert read_output_rows(spark, job.left_late, "ts") == [(11,)]
    assert read_output_rows(spark, job.rejects, "seq") == [(4,)]
    assert sorted(row.ts for row in carried(spark, job, "matchable").collect()) == [
        49,
        50,
    ]


def test_window_join_evicts_closed_windows_and_accepts_pre_epoch_times(spark, tmp_path):
    left, right = (LandingZone(spark, tmp_path, feed) for feed in JoinInWindows.feeds)
    job = JoinInWindows(trigger_s=0, **make_job_paths(tmp_path, "output"))
    rows = [make_reading(seq, "s", ts) for seq, ts in enumerate([-7, 0, 100])]
    query = job.start(left.add(rows), right.add(rows))
    try:
        query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    finally:
        query.stop()
    assert read_output_rows(spark, job.output, "window_start") == [(-10,), (0,), (100,)]


def test_relay_skips_records_redelivered_after_offset_rewind(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "topic_records")
    source = Topic("levels", str(landing.folder))
    target = Topic("copy", str(tmp_path / "copy"))
    job = RelayTopic(source=source, target=target, **make_job_paths(tmp_path))
    for offsets in ([1, 2, 3, 2], [2, 3, 4, 5], []):
        landing.add([("levels", 0, n, b"k", bytes([n]), 0, n != 4, 0) for n in offsets])
        job.catch_up(job.subscribe(spark))
    assert sorted(row.value[0] for row in read_published(spark, target).collect()) == [
        1,
        2,
        3,
        5,
    ]


def test_strict_ingest_fails_before_it_writes(spark, tmp_path):
    job = IngestReadings(strict=True, **make_job_paths(tmp_path, "output", "rejects"))
    with pytest.raises(StreamingQueryException, match="invalid line.*bad_vc"):
        job.catch_up(
            LandingZone(spark, tmp_path, "sensor_lines").add_lines("s1,1,2", "s1,1,x")
        )
    assert not Path(job.output).exists()


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (
            lambda df: aggregate_windows(
                df, ["id"], "event_time", TimeWindows(10), n=F.count("*")
            ),
            [("s", 100, 110, 2), ("s", 110, 120, 1)],
        ),
        (
            lambda df: sessions(df, ["id"], "event_time", 5000, {"n": folds.count()}),
            [("s", 100_000, 110_000, 2), ("s", 111_000, 116_000, 1)],
        ),
    ],
    ids=["windows", "sessions"],
)
def test_window_operators_support_native_spark_watermark(
    spark, tmp_path, operator, expected
):
    rows = [
        make_reading(seq, "s", ts) for seq, ts in enumerate([100, 105, None, 111, 500])
    ]
    watermarked_df = with_event_time(
        LandingZone(spark, tmp_path, "readings").add(rows), "ts", disorder_s=3
    )
    writer = operator(watermarked_df).writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "output")).awaitTermination()
    assert read_output_rows(spark, str(tmp_path / "output")) == expected
