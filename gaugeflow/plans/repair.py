"""Publish on-time window totals, then backfill them with late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.lateness import is_window_expired, with_high_water_mark
from gaugeflow.operators.repair import (
    WINDOW_KEY,
    build_window_upserts,
    compute_window_totals,
)
from gaugeflow.operators.windows import TimeWindows, assign_windows
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import KeyedTable, append_batch, read_appended
from gaugeflow.sources.feeds import read_feed
from gaugeflow.storage import Folder


def publish_windows(
    readings: DataFrame, windows: str, late: str, size_s: int = 10, wait_s: int = 8
) -> None:
    """Write on-time totals to the `windows` table and late readings to the `late` table.

    A reading is late if it arrives once the feed's high-water mark is `wait_s` past its window end.
    A table can only be published once, so new readings require new output directories.
    """
    table = KeyedTable(readings.sparkSession, windows, WINDOW_KEY)
    if table.next_version():
        raise ValueError(f"{windows} has been published already")
    windowed_df = assign_windows(
        with_high_water_mark(readings), "ts", TimeWindows(size_s)
    )
    is_late = is_window_expired("mark", wait_s).alias("missed")
    flagged_df = windowed_df.select("seq", *WINDOW_KEY, "ts", "vc", is_late).persist()
    try:
        append_batch(flagged_df.filter("missed").drop("missed"), late, 0)
        table.upsert(compute_window_totals(flagged_df.filter("NOT missed")), 0)
    finally:
        flagged_df.unpersist()


def merge_late_rows(spark: SparkSession, windows: str, late: str) -> None:
    """Merge readings from the `late` table into the `windows` totals with an idempotent upsert."""
    table = KeyedTable(spark, windows, WINDOW_KEY)
    late_df = read_appended(spark, late)
    affected_windows_df = table.lookup(late_df.select(*WINDOW_KEY))
    table.upsert(
        build_window_upserts(affected_windows_df, late_df), table.next_version()
    )


COMPLETED_WINDOWS_SQL = f"""
SELECT id, window_start, count(*) AS n, count(*) FILTER (mark >= window_start + 18) AS n_repaired,
    sum(vc)::BIGINT AS vc_sum,
    CASE n_repaired WHEN 0 THEN 'kept' WHEN n THEN 'inserted' ELSE 'updated' END AS outcome
FROM {sql.marked("readings")} GROUP BY id, window_start
"""


def completed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 10 s window totals per sensor after merging late rows, with each merge outcome."""
    scratch_dir = Folder.scratch(spark, "repair")
    windows_path = scratch_dir / "windows"
    late_path = scratch_dir / "late"
    publish_windows(read_feed(spark, sf_dir, "readings"), windows_path, late_path)
    merge_late_rows(spark, windows_path, late_path)
    merged_df = KeyedTable(spark, windows_path, WINDOW_KEY).read()
    return merged_df.select(*WINDOW_KEY, "n", "n_repaired", "vc_sum", "outcome")
