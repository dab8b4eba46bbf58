"""Backfill published window totals with late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.frames import union_optional

WINDOW_KEY = ("id", "window_start")


def compute_window_totals(accepted_df: DataFrame) -> DataFrame:
    """Compute the initial window totals, before any late readings are backfilled."""
    published_df = accepted_df.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("n_published"), F.sum("vc").alias("published_sum")
    )
    return _with_totals(
        published_df.selectExpr("*", "0L AS n_repaired", "BIGINT(NULL) AS repaired_sum")
    )


def build_window_upserts(windows_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Return the upserts that backfill `windows_df` from `late_df`, which holds all late rows so far.

    Published and repaired totals are stored separately. The repaired totals are overwritten rather
    than incremented, so the repair is idempotent: repeating it yields no rows.
    """
    late_totals_df = late_df.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("n_late"), F.sum("vc").alias("late_sum")
    )
    merged_df = (
        union_optional(late_totals_df, windows_df)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.coalesce(F.max("n_published"), F.lit(0)).alias("n_published"),
            F.max("published_sum").alias("published_sum"),
            F.max("n_late").alias("n_repaired"),
            F.max("late_sum").alias("repaired_sum"),
            F.coalesce(F.max("n_repaired"), F.lit(0)).alias("n_before"),
        )
    )
    return _with_totals(merged_df.filter("n_repaired > n_before").drop("n_before"))


def _with_totals(windows_df: DataFrame) -> DataFrame:
    return windows_df.selectExpr(
        "*",
        "n_published + n_repaired AS n",
        "coalesce(published_sum + repaired_sum, published_sum, repaired_sum) AS vc_sum",
        "CASE WHEN n_repaired = 0 THEN 'kept' WHEN n_published = 0 THEN 'inserted'"
        " ELSE 'updated' END AS outcome",
    )
