"""Tests for the physical plan properties that let queries scale on a large cluster."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.joins import SALT, interval_join, salt_join_inputs
from gaugeflow.operators.pieces import PIECE, Pieces
from gaugeflow.operators.quality import detect_flatlines
from gaugeflow.operators.scan import add_running_aggregates
from gaugeflow.operators.sketches import collect_hot_values
from gaugeflow.plans import (
    alerts,
    joins,
    lateness,
    quality,
    rankings,
    topics,
    transforms,
    windows,
)
from gaugeflow.plans import running as running_plans
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tests import odd_feeds
from tests.helpers import to_multiset


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("keys", [["key"], []], ids=["a third of the rows", "no key"])
def test_skewed_table_is_split_into_small_groups(spark, keys):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 999) AS key", "id * id AS seq"
    )
    group_sizes_df = Pieces(df, keys, ["seq"]).label(df).groupBy(*keys, PIECE).count()
    assert group_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 12


def test_table_without_hot_keys_needs_one_shuffle(spark):
    df = spark.range(90_000).selectExpr("id % 999 AS key", "id AS seq")
    assert (
        get_query_plan(
            add_running_aggregates(df, ["key"], ["seq"], {"n": folds.count()})
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("sensor", ["id % 999", "if(id % 3 = 0, id % 999, NULL)"])
def test_flatline_detection_parallelism_scales_with_row_count(spark, sensor):
    readings_df = spark.range(2_000_000).selectExpr(
        "id AS seq",
        f"{sensor} AS id",
        "id AS vc",
        "timestamp_seconds(id) AS arrival_time",
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        flatlines_df = detect_flatlines(readings_df, min_readings=1)
        partition_sizes = [
            n for _, n in flatlines_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 600_000


def test_aqe_splits_skewed_timestamp_in_interval_join(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr("id AS seq", "'s' AS id")
    skewed_df = df.withColumn("ts", F.expr("if(seq % 3 = 0, 0, seq)"))
    joined_df = interval_join(
        skewed_df, df.withColumn("ts", F.col("seq")), ["id"], "ts", 0, 0
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df)


def test_salting_distributes_identical_rows_and_preserves_join_result(spark):
    left = spark.range(0, 900, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS site"
    )
    right = spark.range(0, 900, numPartitions=16).selectExpr(
        "if(id % 3 = 1, 1, id) AS site"
    )
    hot_keys = collect_hot_values(left, "site", 10), collect_hot_values(
        right, "site", 10
    )
    assert hot_keys == ([0], [1])
    salted_left, salted_right = salt_join_inputs(
        left, right, F.col("site"), *hot_keys, ways=32
    )
    assert (
        salted_left.groupBy("site", SALT).count().agg(F.max("count")).first()[0] < 100
    )
    assert to_multiset(
        salted_left.join(salted_right, ["site", SALT]).drop(SALT)
    ) == to_multiset(left.join(right, "site"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(transforms.one_sensor(spark, odd_dir))
    assert "EqualTo(id,s1)" in plan
    assert "arrival_time" not in plan


def test_rankings_apply_partial_aggregation_and_limit_before_shuffle(spark, odd_dir):
    plan = get_query_plan(rankings.top_event_levels(spark, odd_dir))
    assert "partial_count" in plan
    assert "row_number(), 2, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_level_reports,
        running_plans.running_sum,
        windows.reading_sessions,
        windows.last_five,
        lateness.lateness_audit,
        joins.pairs_in_interval,
        alerts.alert_episodes,
        quality.hourly_health,
        quality.gauge_agreement,
    ],
)
def test_plans_are_parallel_and_stay_in_the_jvm(spark, odd_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(query(spark, odd_dir))
    for operator in ("SinglePartition", "Cartesian", "Broadcast", "Python", "InArrow"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("query", "scans"), [(topics.missing_offsets, 1), (quality.hourly_health, 2)]
)
def test_feed_reports_reuse_file_scans(spark, recordings, query, scans):
    report_df = query(spark, str(recordings / "sf0.001"))
    assert report_df.collect()
    assert (
        get_query_plan(report_df).partition("== Initial Plan ==")[0].count("FileScan")
        == scans
    )


def test_hourly_health_returns_no_rows_for_empty_feed(spark, tmp_path):
    odd_feeds.write_feed_file(tmp_path / "sensor_lines.parquet", "sensor_lines", [])
    assert quality.hourly_health(spark, str(tmp_path)).collect() == []
