"""Example-based unit tests for individual operators."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions import clock, folds, text
from gaugeflow.operators import (
    alerts,
    joins,
    lateness,
    layout,
    quality,
    ranking,
    running,
    scan,
    transforms,
    windows,
)
from gaugeflow.operators.parsing import parse_readings
from gaugeflow.operators.windows import TimeWindows
from gaugeflow.plans.rankings import top_levels
from tests.helpers import to_multiset, in_order, numbered

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def evaluate(spark, sql_type: str, values: list, expression) -> list:
    df = numbered(spark, f"x {sql_type}", [(value,) for value in values])
    return [result for (result,) in in_order(df.withColumn("y", expression), "y")]


def make_arrivals_df(spark, schema: str, rows: list[tuple]):
    """Build a single-sensor DataFrame. Each row starts with its arrival time in seconds."""
    columns = {"id": F.lit("s1"), "arrival_time": F.timestamp_seconds("second")}
    return numbered(spark, f"second bigint, {schema}", rows).withColumns(columns)


def test_words_drops_only_trailing_empty_tokens(spark):
    lines = [" a  b  ", "", "  ", "a\t", None]
    expected = [["", "a", "", "b"], [""], [], ["a\t"], None]
    assert evaluate(spark, "string", lines, text.words("x")) == expected


def test_string_hash_wraps_on_overflow_and_handles_surrogate_pairs(spark):
    texts = ["", "s1", "polygenelubricants", "😀"]
    assert evaluate(spark, "string", texts, text.string_hash("x")) == [
        0,
        3614,
        -(2**31),
        1772899,
    ]


def test_floor_to_rounds_down_without_overflow(spark):
    times = [19, 0, -1, -10, LONG_MAX, LONG_MIN]
    expected = [10, 0, -10, -10, LONG_MAX - 7, None]
    assert evaluate(spark, "bigint", times, clock.floor_to("x", 10)) == expected


def test_timestamp_formatting_ignores_session_time_zone(spark):
    # 02:30 on 2025-03-09 falls in a DST gap in the session time zone.
    epoch_millis = [1_741_487_400_050, -1]
    timestamp_col = F.timestamp_millis("x")
    formatted = F.array(
        clock.format_timestamp(timestamp_col), clock.format_hour(timestamp_col)
    )
    assert evaluate(spark, "bigint", epoch_millis, formatted) == [
        ["2025-03-09 02:30:00.050", "2025-03-09--10"],
        ["1969-12-31 23:59:59.999", "1970-01-01--07"],
    ]


def test_parse_readings_reports_first_validation_error(spark):
    lines = [
        "s1,1,2,9",
        ",+01,-2",
        None,
        "s1,1",
        "s1,x,y",
        "s1, 1,2",
        "s1,1,",
        "s1,1,2147483648",
    ]
    parsed_df = parse_readings(
        numbered(spark, "line string", [(line,) for line in lines])
    )
    reasons = [None, None, "null", "short", "bad_ts", "bad_ts", "bad_vc", "bad_vc"]
    assert in_order(parsed_df, "reason") == [(reason,) for reason in reasons]
    assert in_order(parsed_df, "id", "ts", "vc")[:2] == [("s1", 1, 2), ("", 1, -2)]


def test_route_uses_first_match_and_branch_emits_all_matches(spark):
    df = numbered(spark, "x int", [(6,), (3,), (1,), (None,)])
    conditions = {"two": F.expr("x % 2 = 0"), "three": F.expr("x % 3 = 0")}
    routes = [("two",), ("three",), ("main",), ("main",)]
    assert in_order(transforms.route(df, conditions), "route") == routes
    branches = to_multiset(transforms.branch(df, conditions).drop("seq"))
    assert branches == to_multiset([(6, "two"), (6, "three"), (3, "three")])


def test_partition_sizes_reflect_modulo_partitioning(spark):
    partitioned_df = layout.partition_by_modulo(
        numbered(spark, "x int", [(-1,), (2,), (3,)]), "x", 3
    )
    assert to_multiset(layout.partition_sizes(partitioned_df)) == to_multiset(
        [(0, 1), (2, 2)]
    )


def test_running_max_updates_one_field_and_max_row_updates_all_fields(spark):
    df = numbered(
        spark, "ts int, vc int", [(None, None), (1, 4), (2, 11), (3, 11), (4, 8)]
    )
    max_level_folds = running.one_field_folds(folds.highest, "vc", ["ts"])
    max_field_df = scan.add_running_aggregates(df, [], ["seq"], max_level_folds)
    assert in_order(max_field_df, "ts", "vc") == [
        (None, None),
        (None, 4),
        *[(None, 11)] * 3,
    ]
    max_row_df = scan.add_running_aggregates(
        df, [], ["seq"], running.max_row_folds("vc", "seq", ["ts"])
    )
    assert in_order(max_row_df, "best.ts", "best.vc") == [
        (None, None),
        (1, 4),
        *[(2, 11)] * 3,
    ]


def test_top_values_per_sliding_window(spark):
    df = numbered(
        spark, "ts int, vc int", [(1, 1), (2, 1), (3, 2), (6, 2), (7, 2), (8, 3)]
    )
    assert sorted(
        to_multiset(ranking.top_per_window(df, "ts", "vc", TimeWindows(10, 5), 2))
    ) == [
        *((5, 1, 1, 2), (5, 2, 2, 1)),
        *((10, 1, 2, 3), (10, 2, 1, 2)),
        *((15, 1, 2, 2), (15, 2, 3, 1)),
    ]


@pytest.mark.parametrize(
    "time",
    [
        "second",
        "timestamp_seconds(second)",
        "timestampadd(SECOND, second, TIMESTAMP_NTZ '1970')",
    ],
)
def test_windows_are_consistent_across_time_column_types(spark, time):
    seconds = [-8, -1, 0, 2, 9, 1_741_487_400]
    window_spec = TimeWindows(7, 3, offset_s=-1)
    df = numbered(spark, "second bigint", [(second,) for second in [*seconds, None]])
    top_df = top_levels(
        df.selectExpr(f"{time} AS at", "1.5 AS height"), "at", "height", window_spec
    )
    window_ends = to_multiset(
        (end,) for s in seconds for end in range(s + 1, s + 8) if (end - 7) % 3 == 2
    )
    assert to_multiset(top_df) == to_multiset(
        (end, 1, 1, n) for (end,), n in window_ends.items()
    )


@pytest.mark.parametrize("shape", [(0, None), (10, 0), (10, 11)])
def test_invalid_window_size_or_slide_raises(shape):
    with pytest.raises(ValueError):
        TimeWindows(*shape)


@pytest.mark.parametrize(
    ("size", "slide", "expected"),
    [
        (5, None, [[1, 2, 3, 4, 5]]),
        (5, 2, [[1, 2], [1, 2, 3, 4], [2, 3, 4, 5, 6]]),
        (2, 3, [[2, 3], [5, 6]]),
    ],
)
def test_count_windows(spark, size, slide, expected):
    df = spark.range(1, 8).toDF("seq")
    members_agg = windows.members("seq")["seq"]
    windowed_df = windows.count_windows(
        df, [], ["seq"], size, slide, listed=members_agg
    )
    assert sorted(map(tuple, windowed_df.collect())) == list(enumerate(expected, 1))


def test_rows_exactly_one_gap_apart_share_a_session(spark):
    df = make_arrivals_df(spark, "vc int", [(0, 1), (5, 1), (11, 1)])
    sessions_df = windows.sessions(df, [], "arrival_time", 5000, {"n": folds.count()})
    assert to_multiset(sessions_df) == to_multiset(
        [(0, 10_000, 2), (11_000, 16_000, 1)]
    )


def test_window_and_interval_joins_differ_at_boundaries(spark):
    left = spark.createDataFrame(
        [("d", 4), ("e", 5), ("f", 8), (None, 1)], "id string, ts int"
    )
    right = spark.createDataFrame(
        [("d", 5), ("e", 9), ("f", 4), (None, 1)], "id string, ts int"
    )
    assert to_multiset(joins.window_join(left, right, ["id"], "ts", 5)) == to_multiset(
        [("e", 5, 5, 9)]
    )
    interval_df = joins.interval_join(left, right, ["id"], "ts", -4, 2)
    assert to_multiset(interval_df) == to_multiset([("d", 4, 5), ("f", 8, 4)])


def test_jumps_treats_expired_previous_level_as_zero(spark):
    df = make_arrivals_df(spark, "vc int", [(1, 20), (2, 30), (7, 26)])
    assert in_order(alerts.jumps(df), "vc", "prev_vc") == [(20, 0)]
    with_ttl_df = alerts.jumps(df, forget_after_ms=5000)
    assert in_order(with_ttl_df, "vc", "prev_vc") == [(20, 0), (26, 0)]


def test_late_rows_revise_a_window_until_it_closes(spark):
    seconds = [1, 5, 10, 11, 8, 9, 13, 4, 14, 6, 18, 19, 2]
    watermarked_df = lateness.with_high_water_mark(
        numbered(spark, "ts bigint", [(second,) for second in seconds])
    )
    windowed_df = windows.assign_windows(watermarked_df, "ts", TimeWindows(10))
    windowed_df = windowed_df.withColumn("status", lateness.status(3, 5))
    late_rows = in_order(windowed_df.filter("status != 'on_time'"), "ts", "status")
    assert late_rows == [(4, "late"), (6, "late"), (2, "dropped")]
    deltas_df = lateness.compute_revision_deltas(windowed_df, [], {"n": folds.count()})
    revisions_df = lateness.accumulate_revisions(deltas_df, [], ["n"])
    expected = [(0, 0, 4), (0, 1, 5), (0, 2, 6), (10, 0, 6)]
    assert to_multiset(
        revisions_df.select("window_start", "revision", "n")
    ) == to_multiset(expected)


def test_lateness_audit_handles_extreme_timestamps(spark):
    df = numbered(spark, "ts bigint", [(LONG_MIN,), (5,), (LONG_MAX,), (LONG_MIN,)])
    assert in_order(lateness.audit_lateness(df, 3), "late") == [
        (False,),
        (False,),
        (False,),
        (True,),
    ]


def test_batch_operators_reject_streaming_dataframes(spark):
    with pytest.raises(ValueError, match="gaugeflow.streaming"):
        scan.add_running_aggregates(
            spark.readStream.format("rate").load(), [], ["value"], {"n": folds.count()}
        )


def test_finds_offset_gaps_at_block_boundaries(spark):
    boundaries = [sign << bits for sign in (-1, 0, 1) for bits in (16, 32, 48)]
    logs = [
        [
            LONG_MIN,
            LONG_MAX,
            *(boundary + delta for boundary in boundaries for delta in deltas),
        ]
        for deltas in ((-1, 0, 5), (-2, 1), ())
    ]
    rows = [
        ("t", partition, offset)
        for partition, log in enumerate(logs)
        for offset in (*log, None)
    ]
    records_df = spark.createDataFrame(
        rows, "topic string, partition_no int, offset_no bigint"
    )
    assert to_multiset(quality.find_offset_gaps(records_df)) == to_multiset(
        ("t", partition, low + 1, high - 1)
        for partition, log in enumerate(logs)
        for low, high in pairwise(sorted(log))
        if low + 1 < high
    )
