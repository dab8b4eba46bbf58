"""Approximate statistics for tuning, and an early-warning model trained on historical data."""

import json
import logging

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.clock import floor_to
from gaugeflow.operators import early_warning
from gaugeflow.operators.sketches import (
    estimate_distinct_per_window,
    restore_exact_integers,
    quantiles,
)
from gaugeflow.operators.windows import TimeWindows
from gaugeflow.sinks.tables import materialize
from gaugeflow.sources.feeds import read_feed
from gaugeflow.storage import Folder

log = logging.getLogger(__name__)


def active_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct sensor count per one-hour window, sliding every five minutes."""
    readings_df = read_feed(spark, sf_dir, "readings")
    windows = TimeWindows(3600, 300)
    counts_df = estimate_distinct_per_window(
        readings_df, F.unix_seconds("arrival_time"), "id", windows
    )
    return counts_df.selectExpr("window_end", "n", "distinct_est AS sensors_est")


def level_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 levels per sensor, for tuning alert thresholds."""
    quantiles_df = quantiles(
        read_feed(spark, sf_dir, "readings"), ["id"], "vc", [50, 90, 99], 0.01
    )
    return quantiles_df.selectExpr(
        "id", "n", "quantiles[0] p50", "quantiles[1] p90", "quantiles[2] p99"
    )


def delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles, for tuning the watermark delay."""
    percentiles = [50, 90, 95, 99]
    delays_df = read_feed(spark, sf_dir, "readings").select(
        floor_to(F.unix_seconds("arrival_time"), 3600).alias("hour_start"),
        F.expr(
            "try_subtract(unix_millis(arrival_time), try_multiply(ts, 1000)) AS delay_ms"
        ),
    )
    explode_expr = F.inline(F.arrays_zip(F.lit(percentiles), "quantiles")).alias(
        "pct", "delay_ms"
    )
    quantiles_df = quantiles(delays_df, ["hour_start"], "delay_ms", percentiles, 0.001)
    quantiles_df = quantiles_df.select("*", explode_expr).select(
        "hour_start", "pct", "n", "delay_ms"
    )
    return restore_exact_integers(quantiles_df, delays_df, ["hour_start"], "delay_ms")


def backtest_early_warning(readings: DataFrame, output: str) -> DataFrame:
    """Train on the first half of the arrival time range and score the second half.

    Writes the sensor features (`situations`), the trained `model` and the holdout error metrics
    (`report.json`) to `output`, which must be a new directory.
    """
    spark = readings.sparkSession
    output_dir = Folder(readings.sparkSession, output)
    features_df = materialize(
        early_warning.situations(readings), output_dir / "situations"
    )
    labelled_df = early_warning.select_labelled_examples(features_df)

    midpoint_expr = (
        "(unix_millis(min(arrival_time)) + unix_millis(max(arrival_time))) / 2"
    )
    (cutoff_ms,) = readings.selectExpr(midpoint_expr).first()
    early_warning.train(labelled_df.filter(F.col("label_ms") < cutoff_ms)).save(
        output_dir / "model"
    )

    model = DecisionTreeRegressionModel.load(output_dir / "model")
    is_holdout = F.col("arrival_ms") >= cutoff_ms
    report = json.dumps(
        early_warning.evaluate(model, labelled_df.filter(is_holdout)).first().asDict()
    )
    output_dir.publish_text("report.json", report)
    log.info("early warning on held-out cases: %s", report)
    scored_df = early_warning.score(
        model, early_warning.select_examples(features_df).filter(is_holdout)
    )
    return scored_df.select("seq", "id", "risk")


def high_level_risks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each normal-level holdout reading, predict the probability that the next exceeds 10."""
    output_path = Folder.scratch(spark, "early-warning").path
    return backtest_early_warning(read_feed(spark, sf_dir, "readings"), output_path)
