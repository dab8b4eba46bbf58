"""Job results are unaffected by crashes, retries and micro-batch boundaries."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow.plans import lateness, running, timers, windows
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, session_settings
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.storage import Folder
from gaugeflow.streaming.deadlines import EventDeadlines
from gaugeflow.streaming.event_windows import EventWindows
from gaugeflow.streaming.micro_batch import MicroBatch
from gaugeflow.streaming.replay import REPLAY_BATCH_ROWS_KEY, Replay
from gaugeflow.streaming.running import CountWindows, RunningTopLevels
from gaugeflow.streaming.words import RunningWordCount, WordTotals
from tests.helpers import LandingZone, to_multiset, make_job_paths, run_duckdb_query

pytestmark = pytest.mark.usefixtures("small_batches")


def run_with_publish_failure(
    run_job, stream, monkeypatch, folder_name: str, fail_after_publish: bool
) -> None:
    """Run a job with a failure injected just before or after it publishes to the named folder."""
    original_reveal = Folder.reveal

    def failing_reveal(folder, staging_path, name):
        is_target = Path(folder.path).name == folder_name
        if fail_after_publish or not is_target:
            original_reveal(folder, staging_path, name)
        if is_target:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(Folder, "reveal", failing_reveal)
        run_job(stream)


@pytest.mark.parametrize("point", [("output", False), ("done", False), ("done", True)])
def test_cross_batch_state_recovers_after_crash(spark, tmp_path, monkeypatch, point):
    landing = LandingZone(spark, tmp_path, "text_lines")
    job = RunningWordCount(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.add_lines("a b"))
    run_with_publish_failure(
        job.catch_up, landing.add_lines("a a"), monkeypatch, *point
    )
    job.catch_up(landing.add_lines("b a"))
    expected = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2)]
    assert to_multiset(
        read_appended(spark, job.output).select("word", "n")
    ) == to_multiset(expected)


@pytest.mark.parametrize("point", [("output", False), ("output", True), ("done", True)])
def test_state_store_and_table_stay_consistent_after_crash(
    spark, tmp_path, monkeypatch, point
):
    landing = LandingZone(spark, tmp_path, "text_lines")
    job = WordTotals(**make_job_paths(tmp_path, "output"))
    run_with_publish_failure(
        job.catch_up, landing.add_lines("a b a"), monkeypatch, *point
    )
    job.catch_up(landing.add_lines("a c"))
    job.catch_up(landing.stream)
    totals_df = KeyedTable(spark, job.output, job.keys).read()
    assert to_multiset(totals_df) == to_multiset([("a", 3), ("b", 1), ("c", 1)])


@pytest.mark.parametrize("point", [("output", True), ("done", True)])
def test_compacted_state_recovers_after_crash(spark, tmp_path, monkeypatch, point):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = RunningTopLevels(**make_job_paths(tmp_path, "output"))
    run_with_publish_failure(
        job.catch_up, landing.add_lines("s,0,5"), monkeypatch, *point
    )
    job.catch_up(landing.add_lines("s,0,7"))
    expected = [(1, "s", 5, None, None), (2, "s", 7, 5, None)]
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(expected)


@pytest.mark.parametrize("point", [("done", False), ("done", True)])
def test_job_recovers_from_crashes_before_and_during_finish(
    spark, tmp_path, monkeypatch, point
):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = EventWindows(**make_job_paths(tmp_path, "output"))
    run_with_publish_failure(
        job.catch_up, landing.add_lines("s,1,1"), monkeypatch, *point
    )
    run_with_publish_failure(
        job.finish, landing.add_lines("s,2,2"), monkeypatch, *point
    )
    job.finish(landing.stream)
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(
        [("s", 0, 10, 2, "1:1,2:2")]
    )


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (EventWindows, [("s", 0, 10, 3, "1:5,2:7,3:6")]),
        (
            RunningTopLevels,
            [(1, "s", 5, None, None), (2, "s", 7, 5, None), (3, "s", 7, 6, 5)],
        ),
    ],
    ids=["carried state", "state store"],
)
def test_job_resumes_after_crash_between_batch_cleanup_and_spark_commit(
    spark, tmp_path, monkeypatch, job_type, expected
):
    original_run = MicroBatch.run

    def fail_after_second_batch(batch, step, df):
        original_run(batch, step, df)
        if batch.id == 1:
            raise OSError("simulated crash")

    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = job_type(trigger_s=0, **make_job_paths(tmp_path, "output"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(MicroBatch, "run", fail_after_second_batch)
        query = job.start(landing.add_lines("s,1,5"))
        try:
            query.processAllAvailable()
            landing.add_lines("s,2,7")
            query.awaitTermination(120)
        finally:
            query.stop()
    assert Folder(spark, f"{job.checkpoint}/done").names() == ["1"]
    job.finish(landing.add_lines("s,3,6"))
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(expected)


def test_step_input_lineage_excludes_state_store(spark, tmp_path, monkeypatch):
    original_step = RunningWordCount.step
    lineages = []

    def step_spy(job, df, batch):
        lineages.append(df.rdd.toDebugString().decode())
        original_step(job, df, batch)

    monkeypatch.setattr(RunningWordCount, "step", step_spy)
    job = RunningWordCount(**make_job_paths(tmp_path, "output"))
    job.catch_up(LandingZone(spark, tmp_path, "text_lines").add_lines("a a"))
    assert ["StateStore" in lineage for lineage in lineages] == [False]
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(
        [(1, 0, "a", 1), (1, 1, "a", 2)]
    )
    assert not list(Path(job.checkpoint).glob("_draft*"))


def test_replay_state_partitions_grow_slower_than_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    original_step = RunningWordCount.step
    partition_counts = []
    cores = spark.sparkContext.defaultParallelism

    def step_spy(job, df, batch):
        partition_counts.append(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)))
        original_step(job, df, batch)

    monkeypatch.setattr(RunningWordCount, "step", step_spy)
    monkeypatch.setattr("gaugeflow.streaming.replay._MIN_TASK_ROWS", 1)
    job = RunningWordCount(**make_job_paths(tmp_path, "output"))
    num_rows = 4 * cores
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(num_rows)}):
        Replay([spark.range(num_rows).selectExpr("id AS seq", "'a' AS line")]).through(
            job
        )
    assert partition_counts == [4 * cores, 4 * cores]
    assert len(list(Path(job.checkpoint).glob("progress/state/0/[0-9]*"))) == 2 * cores
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(
        (n, 0, "a", n + 1) for n in range(num_rows)
    )


def test_resume_rejects_changed_window_size(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    job = EventWindows(**make_job_paths(tmp_path, "output"))
    job.catch_up(landing.stream)
    with pytest.raises(ValueError, match="size_s"):
        replace(job, size_s=60).finish(landing.stream)
    replace(job, trigger_s=60).catch_up(landing.stream)


def test_new_checkpoint_cannot_write_to_existing_output(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "text_lines")
    output = str(tmp_path / "output")
    RunningWordCount(output=output, checkpoint=f"{tmp_path}/old").catch_up(
        landing.add_lines("a")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        RunningWordCount(output=output, checkpoint=f"{tmp_path}/new").catch_up(
            landing.stream
        )


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (EventWindows, lateness.EVENT_WINDOWS_SQL),
        (EventDeadlines, timers.EVENT_DEADLINES_SQL),
        (CountWindows, windows.GROUPS_OF_FIVE_SQL),
        (RunningTopLevels, running.STREAMED_TOP_THREE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_batch_and_micro_batch_results_match(
    spark, odd_dir, tmp_path, job_type, statement
):
    lines_df, (_, expected) = read_feed(
        spark, odd_dir, "sensor_lines"
    ), run_duckdb_query(statement, odd_dir)
    batch_job, streaming_job = (
        job_type(**make_job_paths(tmp_path / name, "output"))
        for name in ("one", "many")
    )
    batch_job.run_batch(lines_df)
    with pytest.raises(ValueError, match="earlier run"):
        batch_job.run_batch(lines_df)
    with session_settings(spark, {REPLAY_BATCH_ROWS_KEY: "150"}):
        Replay([lines_df]).through(streaming_job)
    assert (
        len(Folder(spark, streaming_job.output).names()) == 4 + streaming_job.holds_back
    )
    assert to_multiset(read_appended(spark, batch_job.output)) == expected
    assert to_multiset(read_appended(spark, streaming_job.output)) == expected
