"""The ordered operators and the joins agree with a plain loop, on any rows."""

from collections import Counter

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.joins import interval_join, latest_join, nearest_join
from gaugeflow.operators.ranking import top_k_values, with_running_top_k
from gaugeflow.operators.running import histogram, running_histogram
from gaugeflow.operators.scan import (
    add_preceding_aggregates,
    add_running_aggregates,
    totals,
)
from gaugeflow.operators.windows import sessions
from tests.helpers import to_multiset, in_order, numbered

few_examples = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
keys = st.sampled_from(["hot", "hot", "hot", "", None])
levels = st.sampled_from([None, -(2**31), -3, 0, 1, 2, 2, 9, 10, 2**31 - 1])
readings = st.lists(st.tuples(keys, levels), min_size=20, max_size=150)
span_lengths = st.sampled_from([0, 1, 2, 5, 90])
keyed_timestamps = st.lists(
    st.tuples(keys, st.integers(-12, 12)), min_size=10, max_size=50
)


def get_running_values_by_key(rows: list[tuple]) -> list[list]:
    """For each row, the values of its key up to and including its own."""
    return [
        [v for k, v in rows[: end + 1] if k == key] for end, (key, _) in enumerate(rows)
    ]


def drop_nulls(values: list) -> list:
    return [value for value in values if value is not None]


def halves(spark, rows: list[tuple]):
    table = numbered(spark, "id string, vc int", rows).repartition(3)
    cut = len(rows) // 3
    return table.filter(f"seq <= {cut}"), table.filter(f"seq > {cut}"), cut


@few_examples
@given(rows=readings)
@example(rows=[])
def test_folds_continue_from_saved_totals(spark, rows):
    def folded(values):
        if not values:
            return (None,) * 7
        numbers = drop_nulls(values)
        ends = (
            (sum(numbers), min(numbers), max(numbers), numbers[-1])
            if numbers
            else (None,) * 4
        )
        return len(values), values[0], values[-1], *ends

    kinds = [
        folds.first,
        folds.last,
        folds.total,
        folds.lowest,
        folds.highest,
        folds.last_known,
    ]
    every_fold = {"n": folds.count()} | {kind.__name__: kind("vc") for kind in kinds}
    earlier, later, cut = halves(spark, rows)
    arguments = ["id"], ["seq"], every_fold
    saved = totals(earlier, *arguments)
    expected = get_running_values_by_key(rows)[cut:]
    including = in_order(add_running_aggregates(later, *arguments, saved), *every_fold)
    assert including == [folded(values) for values in expected]
    excluding = in_order(
        add_preceding_aggregates(later, *arguments, saved), *every_fold
    )
    assert excluding == [folded(values[:-1]) for values in expected]


@few_examples
@given(rows=readings)
def test_highest_values_so_far(spark, rows):
    earlier, later, cut = halves(spark, rows)
    saved = top_k_values(earlier, ["id"], "vc", 4)
    tops = with_running_top_k(later, ["id"], ["seq"], "vc", 4, saved)
    descending = (
        sorted(drop_nulls(values), reverse=True)
        for values in get_running_values_by_key(rows)
    )
    expected = [(*values, None, None, None, None)[:4] for values in descending]
    assert in_order(tops, "top1", "top2", "top3", "top4") == expected[cut:]


@few_examples
@given(rows=readings)
def test_histogram_so_far(spark, rows):
    earlier, later, cut = halves(spark, rows)
    listed = running_histogram(
        later, ["id"], ["seq"], "vc", histogram(earlier, ["id"], "vc")
    )
    expected = []
    for values in get_running_values_by_key(rows)[cut:]:
        if values[-1] is not None:
            counts = Counter(drop_nulls(values))
            listing = ",".join(f"{value}:{counts[value]}" for value in sorted(counts))
            expected.append((counts[values[-1]], listing))
    assert in_order(listed, "n", "counts") == expected


def test_histogram_over_many_blocks_of_rows(spark, small_batches):
    levels = [seq if seq % 97 == 0 else seq * seq % 7 - 3 for seq in range(3000)]
    rows = numbered(spark, "id string, vc int", [("s", level) for level in levels])
    counts, expected = Counter(), []
    for level in levels:
        counts[level] += 1
        expected.append(
            (counts[level], ",".join(f"{v}:{counts[v]}" for v in sorted(counts)))
        )
    assert (
        in_order(running_histogram(rows, ["id"], ["seq"], "vc"), "n", "counts")
        == expected
    )


@few_examples
@given(spans=st.lists(st.tuples(st.integers(0, 300), span_lengths), min_size=30))
def test_long_spans_bridge_sessions_across_pieces(spark, spans):
    expected = []
    for start, length in sorted(span for span in spans if span[1] > 0):
        if not expected or start > expected[-1][1]:
            expected.append([start, start, 0])
        expected[-1][1:] = max(expected[-1][1], start + length), expected[-1][2] + 1
    rows = numbered(spark, "ms bigint, gap int", spans).withColumn(
        "at", F.timestamp_millis("ms")
    )
    found = sessions(rows, [], "at", F.col("gap"), {"n": folds.count()}, ["seq"])
    assert to_multiset(found) == to_multiset(expected)


@few_examples
@given(
    left=keyed_timestamps,
    right=keyed_timestamps,
    lower=st.integers(-6, 3),
    length=st.integers(0, 7),
)
def test_interval_join_finds_each_pair_once(spark, left, right, lower, length):
    tables = (numbered(spark, "id string, ts int", side) for side in (left, right))
    pairs = interval_join(*tables, ["id"], "ts", lower, lower + length)
    assert to_multiset(pairs.select("left_seq", "right_seq")) == to_multiset(
        (left_seq, right_seq)
        for left_seq, (key, since) in enumerate(left, 1)
        for right_seq, (other, time) in enumerate(right, 1)
        if key is not None and key == other and 0 <= time - since - lower <= length
    )


@few_examples
@given(left=keyed_timestamps, right=keyed_timestamps, within=st.integers(0, 3))
@example(left=[("", 8), ("", 9)], right=[("", 9), ("", 7), ("", 9)], within=1)
def test_nearest_join_prefers_the_closer_and_then_the_earlier_row(
    spark, left, right, within
):
    def partner(key, time):
        own = [(abs(t - time), seq) for seq, (k, t) in enumerate(right, 1) if k == key]
        distance, seq = min(own, default=(0, None))
        return seq if key is not None and distance <= within else None

    tables = (numbered(spark, "id string, ts int", side) for side in (left, right))
    joined = nearest_join(*tables, ["id"], "ts", "seq", within)
    assert in_order(joined, "partner.seq") == [(partner(*row),) for row in left]


@few_examples
@given(rows=keyed_timestamps, versions=keyed_timestamps)
@example(rows=[("hot", 1)], versions=[])
def test_both_ways_to_the_latest_version_agree(spark, rows, versions):
    history = sorted((time, seq, note) for seq, (note, time) in enumerate(versions, 1))
    expected = [
        max((v for v in history if v[0] <= time), default=(None,) * 3)[1:]
        for _, time in rows
    ]
    asking = numbered(spark, "id string, ts int", rows)
    tables = asking, numbered(spark, "note string, ts int", versions)
    for max_inlined in (0, 1000):
        joined = latest_join(*tables, "ts", "seq", max_inlined)
        assert in_order(joined, "version.seq", "version.note") == expected
