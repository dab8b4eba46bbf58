"""Check queries that have no SQL equivalent against Python references or their error bounds."""

import json
import math
import time
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeflow.plans import estimates, joins, layout, timers, topics, user_code, words
from gaugeflow.sources.feeds import read_feed
from tests import odd_feeds
from tests.helpers import to_multiset, parse_reading, run_duckdb_query

FEEDS = odd_feeds.build()


@pytest.fixture(scope="module")
def recording(recordings) -> str:
    return str(recordings / "sf0.01")


@pytest.fixture(params=["odd_dir", "recording"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_readings(data_dir: str) -> list[tuple]:
    """Load readings as `(seq, id, ts, vc, arrival_ms)` tuples, sorted by `seq`."""
    *columns, arrival = (
        pq.read_table(f"{data_dir}/readings.parquet").sort_by("seq").columns
    )
    arrival_ms = [micros // 1000 for micros in arrival.cast("int64").to_pylist()]
    return list(zip(*(column.to_pylist() for column in columns), arrival_ms))


def get_level_records() -> list[tuple]:
    deduped = {
        record[1:3]: record
        for record in FEEDS["topic_records"]
        if record[0] == "levels"
    }
    return [deduped[partition_offset] for partition_offset in sorted(deduped)]


def test_consumed_lines(spark, odd_dir):
    max_sent_us = defaultdict(lambda: -math.inf)
    expected = []
    for _, partition, offset, _, value, sent_us, *_ in get_level_records():
        line = None if value is None else value.decode(errors="replace")
        is_late = sent_us < max_sent_us[partition] - 10**7
        expected.append((partition, offset, line, sent_us // 1000, is_late))
        max_sent_us[partition] = max(max_sent_us[partition], sent_us)
    assert to_multiset(topics.consumed_lines(spark, odd_dir)) == to_multiset(expected)


def test_consumed_window_totals(spark, odd_dir):
    levels = defaultdict(list)
    for *_, value, _, committed, _ in get_level_records():
        if (
            committed
            and value
            and (reading := parse_reading(value.decode(errors="replace")))
        ):
            sensor, ts, level = reading
            levels[sensor, ts - ts % 10].append(level)
    expected = [
        (*window, len(values), sum(values)) for window, values in levels.items()
    ]
    assert to_multiset(topics.consumed_window_totals(spark, odd_dir)) == to_multiset(
        expected
    )


def test_each_sensor_maps_to_one_partition(spark, odd_dir):
    rows = layout.readings_by_sensor(spark, odd_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        row[:4] for row in FEEDS["readings"]
    )
    assert len({(row.id, row.slot) for row in rows}) == len({row.id for row in rows})
    assert len({row.slot for row in rows}) > 5


@pytest.mark.parametrize("at_random", [False, True])
def test_repartitioning_distributes_rows_evenly(spark, recording, at_random):
    rows = layout.readings_spread_evenly(spark, recording, at_random).collect()
    sizes = Counter(row.slot for row in rows)
    mean = len(rows) / 24
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        row[:4] for row in load_readings(recording)
    )
    assert all(
        abs(sizes[partition] - mean) <= 5 * math.sqrt(mean) for partition in range(24)
    )


def test_lines_are_partitioned_by_hash(spark, odd_dir):
    expected = []
    for seq, line, _ in FEEDS["text_lines"]:
        code_units = memoryview(line.encode("utf-16-le")).cast("H")
        raw_hash = sum(
            unit * 31**power for power, unit in enumerate(reversed(code_units))
        )
        signed_hash = (raw_hash + 2**31) % 2**32 - 2**31
        expected.append((seq, signed_hash, signed_hash % 24))
    assert to_multiset(layout.lines_by_hash(spark, odd_dir)) == to_multiset(expected)


def test_bounded_join_drops_only_pairs_with_a_late_row(spark, odd_dir):
    def get_on_time_seqs(feed):
        event_times = [(seq, ts) for seq, _, ts, *_ in FEEDS[feed] if ts is not None]
        return {
            seq
            for seq, ts in event_times
            if all(t <= ts + 3 for s, t in event_times if s < seq)
        }

    left = get_on_time_seqs("readings")
    right = get_on_time_seqs("control_readings")
    _, all_pairs = run_duckdb_query(joins.PAIRS_IN_WINDOW_SQL, odd_dir)
    on_time_pairs = to_multiset(
        pair for pair in all_pairs if pair[0] in left and pair[1] in right
    )
    assert on_time_pairs
    assert (
        on_time_pairs
        <= to_multiset(joins.streamed_pairs_in_window(spark, odd_dir))
        <= all_pairs
    )


def test_processing_time_windows_and_timers_cover_all_readings_and_never_fire_early(
    spark, odd_dir
):
    started_ms = time.time() * 1000
    fired = timers.live_windows_and_timers(spark, odd_dir).collect()
    readings = filter(
        None, (parse_reading(line) for _, line, _ in FEEDS["sensor_lines"])
    )
    expected = Counter(sensor for sensor, _, _ in readings)
    for kind, duration_ms in (("window", 10_000), ("timer", 5000)):
        kind_rows = [row for row in fired if row.kind == kind]
        assert {row.id: row.n for row in kind_rows} == expected
        assert {row.due_ms - row.start_ms for row in kind_rows} == {duration_ms}
    assert all(
        started_ms < row.due_ms <= row.fired_ms <= time.time() * 1000 for row in fired
    )


def test_processing_time_sessions_match_row_timestamps(spark, odd_dir):
    started_ms = time.time() * 1000
    rows = timers.live_sessions(spark, odd_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in FEEDS["readings"]
    )
    first_batch_ms, second_batch_ms = sorted({row.stamp_ms for row in rows})
    assert started_ms < first_batch_ms < second_batch_ms - 10_000
    session_sizes = Counter((row.id, row.stamp_ms) for row in rows)
    for row in rows:
        n = session_sizes[row.id, row.stamp_ms]
        assert (row.start_ms, row.end_ms, row.n) == (
            row.stamp_ms,
            row.stamp_ms + 5000,
            n,
        )
        assert row.window_counts == ",".join([str(n)] * 5)
        assert row.end_ms <= row.closed_ms <= time.time() * 1000
    assert all(
        row.closed_ms < second_batch_ms
        for row in rows
        if row.stamp_ms == first_batch_ms
    )


def test_raised_levels(spark, odd_dir):
    rows = user_code.raised_levels(spark, odd_dir).collect()
    expected = [
        (seq, None if vc is None else vc + 1) for seq, _, _, vc, _ in FEEDS["readings"]
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert all(row.task_index >= 0 for row in rows)


@pytest.mark.parametrize("query", [user_code.reported_moves, user_code.streamed_moves])
def test_reported_moves(spark, odd_dir, query):
    last_reported = Counter()
    report_counts = Counter()
    expected = []
    for seq, sensor, _, level, _ in FEEDS["readings"]:
        if level is not None and abs(level - last_reported[sensor]) > 10:
            report_counts[sensor] += 1
            expected.append(
                (seq, sensor, level, last_reported[sensor], report_counts[sensor])
            )
            last_reported[sensor] = level
    assert to_multiset(query(spark, odd_dir)) == to_multiset(expected)


@pytest.mark.parametrize("more_words_than_counters", [False, True])
def test_frequent_words_within_error_bounds(
    spark, odd_dir, recordings, more_words_than_counters
):
    data_dir = str(recordings / "sf0.1") if more_words_than_counters else odd_dir
    counts = dict(run_duckdb_query(words.WORD_TOTALS_SQL, data_dir)[1].keys())
    total = sum(counts.values())
    rows = words.frequent_words(spark, data_dir).collect()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        r.word for r in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]


def test_active_sensors_within_error_bounds(spark, data_dir):
    ids_by_window = defaultdict(list)
    for _, sensor, _, _, arrival_ms in load_readings(data_dir):
        for slides_ahead in range(1, 13) if sensor is not None else ():
            ids_by_window[300 * (arrival_ms // 300_000 + slides_ahead)].append(sensor)
    rows = estimates.active_sensors(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (end, len(ids)) for end, ids in ids_by_window.items()
    )
    for end, _, estimate in rows:
        assert estimate == pytest.approx(len(set(ids_by_window[end])), rel=0.05, abs=2)


def is_percentile(
    value: int, values: list[int], percent: float, tolerance: float
) -> bool:
    count_lt = sum(x < value for x in values)
    count_le = sum(x <= value for x in values)
    min_rank, max_rank = (
        (percent + sign * tolerance) / 100 * len(values) + sign for sign in (-1, 1)
    )
    return count_lt < count_le and count_le >= min_rank and count_lt <= max_rank


def test_level_quantiles_within_error_bounds(spark, data_dir):
    levels = defaultdict(list)
    for _, sensor, _, level, _ in load_readings(data_dir):
        if level is not None:
            levels[sensor].append(level)
    rows = estimates.level_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (key, len(values)) for key, values in levels.items()
    )
    assert all(
        is_percentile(r[f"p{p}"], levels[r.id], p, 1)
        for r in rows
        for p in (50, 90, 99)
    )


def check_delay_quantiles(spark, data_dir: str) -> None:
    delays = defaultdict(list)
    for _, _, ts, _, arrival_ms in load_readings(data_dir):
        if ts is not None:
            delays[arrival_ms // 3_600_000 * 3600].append(arrival_ms - 1000 * ts)
    rows = estimates.delay_quantiles(spark, data_dir).collect()
    expected = [
        (hour, pct, len(delays[hour])) for hour in delays for pct in (50, 90, 95, 99)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(
        is_percentile(row.delay_ms, delays[row.hour_start], row.pct, 0.1)
        for row in rows
    )


def test_delay_quantiles_within_error_bounds(spark, data_dir):
    check_delay_quantiles(spark, data_dir)


def test_delay_quantiles_preserve_values_beyond_double_precision(spark, tmp_path):
    readings = [
        (seq, "s1", -(10**15) * seq, 1, 1000 * (2 * seq + 1)) for seq in range(5)
    ]
    odd_feeds.write(tmp_path, {"readings": readings})
    check_delay_quantiles(spark, str(tmp_path))


def get_held_out_labels(data_dir: str) -> dict[int, bool | None]:
    """Label each normal reading in the second half by whether its sensor's next one is high."""
    readings = load_readings(data_dir)
    next_is_high = {}
    labels = {}
    split_ms = (min(row[4] for row in readings) + max(row[4] for row in readings)) / 2
    for seq, sensor, _, level, arrival_ms in reversed(readings):
        if sensor is not None and level is not None:
            if level <= 10 and arrival_ms >= split_ms:
                labels[seq] = next_is_high.get(sensor)
            next_is_high[sensor] = level > 10
    return labels


def test_early_warning_beats_mean_baseline_on_held_out_data(spark, recording, tmp_path):
    readings_df = read_feed(spark, recording, "readings")
    output = str(tmp_path / "backtest")
    risks = dict(
        estimates.backtest_early_warning(readings_df, output).drop("id").collect()
    )
    labels = {
        seq: label
        for seq, label in get_held_out_labels(recording).items()
        if label is not None
    }
    base_rate = sum(labels.values()) / len(labels)
    brier_score = sum((risks[seq] - label) ** 2 for seq, label in labels.items()) / len(
        labels
    )
    assert brier_score <= 0.95 * base_rate * (1 - base_rate)
    assert json.loads(Path(output, "report.json").read_text())[
        "error"
    ] == pytest.approx(brier_score)


def test_risk_scores_do_not_leak_future_readings(spark, odd_dir, tmp_path):
    risks = dict(estimates.high_level_risks(spark, odd_dir).drop("id").collect())
    assert risks.keys() == get_held_out_labels(odd_dir).keys()
    assert all(0 <= risk <= 1 for risk in risks.values())

    cutoff_seq, *_, cutoff_arrival = FEEDS["readings"][-50]
    perturbed_readings = [
        (
            (*row[:3], 99, row[4])
            if row[0] > cutoff_seq and row[4] > cutoff_arrival
            else row
        )
        for row in FEEDS["readings"]
    ]
    odd_feeds.write(tmp_path, {"readings": perturbed_readings})
    perturbed_risks = dict(
        estimates.high_level_risks(spark, str(tmp_path)).drop("id").collect()
    )
    assert len(perturbed_risks) < len(risks)
    assert all(
        perturbed_risks[seq] == risk for seq, risk in risks.items() if seq <= cutoff_seq
    )
