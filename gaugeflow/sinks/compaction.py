"""Incremental compaction of the hourly text archive into a typed table.

Only hourly partitions with new files are reprocessed. Each run that finds new data atomically
publishes one directory:

    run=<n>/readings/bucket=<hour>/   each distinct `id`, `ts`, `vc` with its count `n`
    run=<n>/rejects/bucket=<hour>/    invalid lines with their rejection reasons
    run=<n>/hours.json                manifest of the current run and file count for every hour

Readers use the latest `hours.json`, so partitions superseded by a later run are ignored.
"""

import json
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.parsing import select_valid_rows, parse_readings, rejected
from gaugeflow.sinks.text_files import read_archive_files, read_archive
from gaugeflow.storage import Folder

_HOURS_MANIFEST = "hours.json"
_SCHEMAS = {
    "readings": "id string, ts bigint, vc int, n bigint",
    "rejects": "line string, reason string",
}


def compact_archive(spark: SparkSession, archive: str, output: str) -> list[str]:
    """Incrementally compact an hourly text archive into the typed table at `output`.

    Returns the reprocessed hours. The operation is idempotent and never modifies the archive.
    """
    table_dir = Folder(spark, output)
    manifest, run_id = _read_latest_manifest(table_dir), len(table_dir.names())
    partition_dirs = (
        path.split("/")[-2] for path in read_archive_files(spark, archive).inputFiles()
    )
    file_counts = Counter(
        dir_name.removeprefix("bucket=") for dir_name in partition_dirs
    )
    changed_hours = sorted(
        hour
        for hour, n in file_counts.items()
        if manifest.get(hour, {}).get("files") != n
    )
    manifest |= {
        hour: {"run": run_id, "files": file_counts[hour]} for hour in changed_hours
    }

    def write_run(path: str) -> None:
        lines = read_archive(spark, archive).filter(F.col("bucket").isin(changed_hours))
        parsed = parse_readings(lines).persist()
        try:
            grouped = select_valid_rows(parsed).groupBy("bucket", "id", "ts", "vc")
            datasets = {
                "readings": grouped.agg(F.count("*").alias("n")),
                "rejects": rejected(parsed),
            }
            for name, df in datasets.items():
                # Rebalance to write one file per small partition while still splitting skewed ones.
                writer = df.hint("rebalance", "bucket").write.partitionBy("bucket")
                writer.parquet(f"{path}/{name}")
        finally:
            parsed.unpersist()
        Folder(spark, path).publish_text(_HOURS_MANIFEST, json.dumps(manifest))

    if changed_hours:
        table_dir.publish(_format_run_name(run_id), write_run)
    return changed_hours


def read_compacted(
    spark: SparkSession,
    output: str,
    dataset: str = "readings",
    hours: Collection[str] | None = None,
) -> DataFrame:
    """Read the current `readings` or `rejects` with their `bucket`, optionally only for `hours`."""
    table_dir = Folder(spark, output)
    partition_dirs = (
        f"{_format_run_name(entry['run'])}/{dataset}/bucket={hour}"
        for hour, entry in _read_latest_manifest(table_dir).items()
        if hours is None or hour in hours
    )
    paths = [table_dir / name for name in partition_dirs if name in table_dir]
    if not paths:
        return spark.createDataFrame([], f"bucket string, {_SCHEMAS[dataset]}")
    bucket = F.regexp_extract("_metadata.file_path", "bucket=([^/]+)/[^/]+$", 1)
    return (
        spark.read.schema(_SCHEMAS[dataset])
        .parquet(*paths)
        .select(bucket.alias("bucket"), "*")
    )


def _format_run_name(run_id: int) -> str:
    return f"run={run_id:08}"


def _read_latest_manifest(table_dir: Folder) -> dict[str, dict[str, int]]:
    runs = table_dir.names()
    return (
        json.loads(table_dir.read_text(f"{runs[-1]}/{_HOURS_MANIFEST}")) if runs else {}
    )
