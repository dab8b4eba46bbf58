"""Tests for the hooks that run user-defined Python functions."""

from operator import itemgetter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from gaugeflow.operators import keyed_process
from gaugeflow.operators.dead_band import make_dead_band_process
from gaugeflow.operators.keyed_process import Process, Shortcut, process_by_key
from gaugeflow.operators.transforms import split_by_tag
from gaugeflow.operators.user_code import (
    Aggregator,
    aggregate_with,
    flat_map,
    map_with_lifecycle,
)
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, session_settings
from gaugeflow.sinks.tables import KeyedTable, read_appended, materialize
from gaugeflow.streaming.arrival_windows import ArrivalWindowAggregate
from gaugeflow.streaming.user_code import (
    ARRIVAL,
    ProcessByKey,
    ProcessWithTimers,
    TimerProcessor,
    Timer,
)
from tests.helpers import LandingZone, to_multiset, numbered, make_job_paths


def make_logged_map(log_dir, apply):
    def clean_up(log):
        log.write("closed")
        log.close()

    def set_up(task_index):
        return (log_dir / str(task_index)).open("x")

    return map_with_lifecycle(
        "id", set_up=set_up, apply=apply, clean_up=clean_up, result_type="long"
    )


def test_set_up_and_clean_up_run_once_per_task(spark, tmp_path):
    doubled = make_logged_map(tmp_path, lambda _log, number: 2 * number)
    df = (
        spark.range(0, 50_000, numPartitions=2)
        .select(doubled.alias("x"))
        .filter("x % 4 = 0")
    )
    assert df.agg(F.sum("x")).first()[0] == sum(range(0, 100_000, 4))
    logs = {log.name: log.read_text() for log in tmp_path.iterdir()}
    assert logs == {"0": "closed", "1": "closed"}


def test_clean_up_runs_after_an_error(spark, tmp_path):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        inverse = make_logged_map(tmp_path, lambda _log, number: 1 // number)
        spark.range(0, 1, numPartitions=1).select(inverse).collect()
    assert (tmp_path / "0").read_text() == "closed"


def test_tagged_outputs_can_be_read_independently(spark, tmp_path):
    df = numbered(spark, "text string", [("ab1",), ("",), ("2",)])
    tagged_df = flat_map(
        df,
        lambda row: [
            ("digit" if char.isdigit() else "letter", char) for char in row.text
        ],
        "tag string, item string",
        keep=["seq"],
    )
    outputs = split_by_tag(
        materialize(tagged_df, f"{tmp_path}/t", ["tag"]), "tag", ["digit", "letter"]
    )
    assert to_multiset(outputs["digit"]) == to_multiset([(1, 2, "1"), (3, 0, "2")])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/t/tag=letter")) == to_multiset(
        [(1, 0, "a"), (1, 1, "b")]
    )


def test_accumulators_of_different_tasks_are_merged(spark):
    collect_distinct = Aggregator(
        set, lambda seen, x: seen | {x}, set.union, sorted, "array<bigint>"
    )
    numbers_df = spark.range(0, 90, numPartitions=4)
    df = numbers_df.selectExpr("nullif(id % 2, 0) AS odd", "id DIV 30 AS x")
    results = (
        aggregate_with(df, ["odd"], "x", collect_distinct).drop("accumulator").collect()
    )
    assert {row.odd: row[1:] for row in results} == {
        None: (45, [0, 1, 2]),
        1: (45, [0, 1, 2]),
    }


def test_accumulators_persist_across_micro_batches(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sensor_lines")
    count_distinct = Aggregator(
        set, lambda seen, level: seen | {level}, set.union, len, "int"
    )
    job = ArrivalWindowAggregate(
        aggregator=count_distinct, **make_job_paths(tmp_path, "output")
    )
    for lines in (["s,0,1", "s,0,2"], ["s,0,2", "s,0,3"]):
        job.catch_up(landing.add_lines(*lines))
    windows_df = KeyedTable(spark, job.output, job.keys).read()
    assert to_multiset(windows_df.drop("accumulator")) == to_multiset(
        [("s", 0, 10, 4, 3)]
    )


def make_checksum_process(use_shortcut: bool = False) -> Process:
    """Build a running checksum that always depends on its initial state and mutates state in place."""

    def step(state, row):
        state[0] = (31 * state[0] + (row.ts or 0)) % (2**63 - 25)
        return state, [(row.seq, None if row.ts is None else state[0])]

    def summarise(rows):
        partial_state = [0]
        return sum(len(step(partial_state, row)[1]) for row in rows), partial_state

    def apply_summary(state, summary):
        num_rows, (partial_checksum,) = summary
        return [(31**num_rows * state[0] + partial_checksum) % (2**63 - 25)], num_rows

    shortcut = Shortcut(summarise, apply_summary) if use_shortcut else None
    return Process([7], step, "seq bigint, checksum bigint", shortcut)


CHECKSUM_ROWS = [
    (seq, None if seq % 5 == 0 else "hot", None if seq % 4 == 0 else 2**60 + seq, 0, 0)
    for seq in range(1, 17)
]


def expected_checksums():
    step = make_checksum_process().step
    states = {None: [7], "hot": [7]}
    expected = []
    for seq, sensor, ts, *_ in CHECKSUM_ROWS:
        _, (result,) = step(states[sensor], Row(seq=seq, ts=ts))
        expected.append((*result, sum(row[1] == sensor for row in CHECKSUM_ROWS[:seq])))
    return to_multiset(expected)


@pytest.mark.parametrize("split", [False, True])
def test_process_is_exact_when_state_depends_on_full_history(spark, split):
    df = numbered(
        spark, "id string, ts bigint", [row[1:3] for row in CHECKSUM_ROWS]
    ).coalesce(2)
    result_df = process_by_key(df, ["id"], ["seq"], make_checksum_process(split))
    assert to_multiset(result_df) == expected_checksums()


@given(st.integers(-30, 30), st.lists(st.none() | st.integers(-30, 30), max_size=60))
def test_dead_band_shortcut_matches_row_by_row_processing(initial_state, levels):
    process = make_dead_band_process(10)
    state = initial_state
    num_emitted = 0
    rows = [Row(seq=0, id="s", vc=level) for level in levels]
    for row in rows:
        state, reports = process.step(state, row)
        num_emitted += len(reports)
    assert process.shortcut.skip(
        initial_state, process.shortcut.summarise(iter(rows))
    ) == (state, num_emitted)


def test_job_count_for_stable_sensor_stays_bounded_as_partitions_increase(spark):
    level_expr = "CASE id WHEN 0 THEN 15 WHEN 3999 THEN 4 ELSE 7 END AS vc"
    stable_df = spark.range(4000).selectExpr("id AS seq", level_expr, "'s' AS id")
    job_counts = []
    for partitions in ("2", "16"):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"calm-{partitions}")
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: partitions}):
            reports = to_multiset(
                process_by_key(stable_df, ["id"], ["seq"], make_dead_band_process(10))
            )
        assert reports == to_multiset([(0, "s", 15, 0, 1), (3999, "s", 4, 15, 2)])
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"calm-{partitions}"
                )
            )
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(job_counts) <= 8


def test_streaming_process_restores_state_after_restart(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "readings")
    job = ProcessByKey(
        process=make_checksum_process(), **make_job_paths(tmp_path, "output")
    )
    for rows in (CHECKSUM_ROWS[:9], CHECKSUM_ROWS[9:]):
        # A key's rows arrive out of order and span several Arrow batches.
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
        ):
            job.catch_up(landing.add(rows[::-1]))
    assert to_multiset(read_appended(spark, job.output)) == expected_checksums()


def reference_checksums(rows, key_fn):
    step = make_checksum_process().step
    state_by_key = {}
    expected = []
    for row in rows:
        state, num_emitted = state_by_key.get(key_fn(row), ([7], 0))
        state, (result,) = step(state, Row(seq=row[0], ts=row[2]))
        state_by_key[key_fn(row)] = state, num_emitted + 1
        expected.append((*result, num_emitted + 1))
    return to_multiset(expected)


@pytest.mark.usefixtures("small_batches")
def test_streaming_process_receives_key_groups_and_paged_rows(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "calls"

    class LoggingProcessor(keyed_process._InOrder):
        def handleInputRows(self, key, rows, timerValues):
            chunks = list(rows)
            with log_path.open("a") as log_file:
                log_file.write(f"{sum(map(len, chunks))}\n")
            return super().handleInputRows(key, iter(chunks), timerValues)

    monkeypatch.setattr(keyed_process, "_InOrder", LoggingProcessor)
    rows = [(seq, f"s{seq % 6000}", seq, 0, 0) for seq in range(18_000)]
    job = ProcessByKey(
        process=make_checksum_process(), **make_job_paths(tmp_path, "output")
    )
    job.catch_up(LandingZone(spark, tmp_path, "readings").add(rows))
    assert to_multiset(read_appended(spark, job.output)) == reference_checksums(
        rows, itemgetter(1)
    )
    pages_per_call = list(map(int, log_path.read_text().split()))
    assert len(pages_per_call) <= 4096
    assert sum(pages_per_call) == 6000


@pytest.mark.usefixtures("small_batches")
def test_keys_in_same_group_keep_separate_state_across_runs_and_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_process, "_KEY_GROUPS", 1)
    monkeypatch.setattr(keyed_process, "_ROWS_PER_PAGE", 2)
    sensors = [None, "null", "None", "", "s"]
    levels = [None, 0]
    rows = [
        (seq, sensors[seq % 5], 2**60 + seq, levels[seq % 2], 0) for seq in range(400)
    ]
    landing = LandingZone(spark, tmp_path, "readings")
    job = ProcessByKey(
        process=make_checksum_process(),
        keys=("id", "vc"),
        **make_job_paths(tmp_path, "output"),
    )
    for batch in (rows[:200], rows[200:]):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
        ):
            job.catch_up(landing.add(Random(0).sample(batch, len(batch))))
    assert to_multiset(read_appended(spark, job.output)) == reference_checksums(
        rows, itemgetter(1, 3)
    )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("seq", "complaint"), [(None, "not be null"), (5, "land in order")]
)
def test_streaming_process_fails_on_null_or_non_increasing_seq(
    spark, tmp_path, seq, complaint
):
    landing = LandingZone(spark, tmp_path, "readings")
    job = ProcessByKey(
        process=make_checksum_process(), **make_job_paths(tmp_path, "output")
    )
    job.catch_up(landing.add([(5, "s", 1, 0, 0)]))
    with pytest.raises(StreamingQueryException, match=complaint):
        job.catch_up(landing.add([(9, "s", 1, 0, 0), (seq, "s", 1, 0, 0)]))
    assert to_multiset(read_appended(spark, job.output).select("seq")) == to_multiset(
        [(5,)]
    )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("cut", [2, 4])
def test_timer_callback_can_register_next_timer(spark, tmp_path, cut):
    def reset_timer(context, _reading):
        context.timers = {Timer(ARRIVAL, context.arrival_ms + 1000): 1}
        return []

    def emit_reminder(context, timer, reminder_no):
        if reminder_no < 3:
            context.timers[Timer(ARRIVAL, timer.deadline_ms + 1000)] = reminder_no + 1
        yield *context.key, timer.deadline_ms, reminder_no

    arrivals = [("a", 0), ("b", 1500), ("b", 3700), ("c", 9000)]
    rows = [(seq, sensor, 0, 0, 1000 * ms) for seq, (sensor, ms) in enumerate(arrivals)]
    process = TimerProcessor(
        reset_timer, emit_reminder, "id string, due_ms bigint, no int", lifetime_ms=1
    )
    landing = LandingZone(spark, tmp_path, "readings")
    job = ProcessWithTimers(process=process, **make_job_paths(tmp_path, "output"))
    for batch in filter(None, (rows[:cut], rows[cut:])):
        job.catch_up(landing.add(batch))
    idle_periods = [("a", 0, 3), ("b", 1500, 2), ("b", 3700, 3)]
    expected = [
        (sensor, ms + 1000 * n, n)
        for sensor, ms, count in idle_periods
        for n in range(1, count + 1)
    ]
    assert to_multiset(read_appended(spark, job.output)) == to_multiset(expected)
