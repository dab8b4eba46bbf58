"""Replay recorded feeds through a streaming job, to backfill or to test a change."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from math import ceil, isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugeflow.operators.frames import array_literal, sorted_sample, with_bucket_index
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY, run_concurrently
from gaugeflow.sources.feeds import read_feed, stream_landing
from gaugeflow.storage import Folder
from gaugeflow.streaming.job import Job, MicroBatchJob

REPLAY_BATCH_ROWS_KEY = "spark.gaugeflow.instalmentRows"
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 2_000_000
_SAMPLES_PER_BATCH = 200


def create_job_paths(spark: SparkSession, *outputs: str) -> dict[str, str]:
    """Return new paths in the shared scratch folder for a job's `checkpoint` and named outputs."""
    folder = Folder.scratch(spark, "job")
    return {name: folder / name for name in ("checkpoint", *outputs)}


class Replay:
    """Replay tables in roughly equal batches, range-partitioned by the integer column `order`.

    Rows are written unchanged to landing directories. Each batch is one micro-batch, and the job is
    stopped and restarted from its checkpoint between them. There are at least two batches, and
    enough to keep each within `spark.gaugeflow.instalmentRows` rows of the first table.
    """

    def __init__(self, tables: Sequence[DataFrame], order: Column | str = "seq"):
        self.tables = list(tables)
        self._spark = spark = tables[0].sparkSession
        self.landings = [Folder.scratch(spark, "landing").create() for _ in tables]
        self._order = F.col(order) if isinstance(order, str) else order

        row_count = tables[0].count()
        cores = spark.sparkContext.defaultParallelism
        shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        max_batch_rows = int(
            spark.conf.get(
                REPLAY_BATCH_ROWS_KEY, str(shuffle_partitions * _MAX_TASK_ROWS)
            )
        )
        num_batches = max(2, ceil(row_count / max_batch_rows))
        self._cuts = _even_cuts(
            tables[0].select(self._order.alias("position")), row_count, num_batches
        )
        # Split each batch into enough files to use every core.
        self._file_rows = max(
            _MIN_TASK_ROWS, ceil(1.1 * row_count / num_batches / cores)
        )
        # Each state partition writes files in every micro-batch, so use fewer for small inputs.
        self.partitions = min(
            shuffle_partitions, max(cores, row_count // _MIN_TASK_ROWS)
        )
        # Each state store task reports a metric for every state partition. For aggregates with one
        # row per key, this count keeps that overhead from growing faster than the rest of the work.
        self.state_partitions = isqrt(self.partitions * min(cores, self.partitions))

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, *feeds: str, **options) -> Self:
        return cls([read_feed(spark, data_dir, feed) for feed in feeds], **options)

    def through(self, job: Job, *streams: DataFrame) -> None:
        """Run `job` to completion over all batches, deleting each batch's landing files after use.

        Pass `streams` only if the job needs a custom reader for the `landings` directories.
        """
        job = self._sized(job)
        feeds = list(zip(self.tables, self.landings))
        streams = streams or [
            stream_landing(self._spark, landing_dir.path, table.schema)
            for table, landing_dir in feeds
        ]
        run_concurrently(
            self._spark, [partial(self._land_first, *feed) for feed in feeds]
        )
        staging_tasks = [partial(self._draft_the_rest, *feed) for feed in feeds]
        _, *staging_dirs = run_concurrently(
            self._spark, [partial(job.catch_up, *streams), *staging_tasks]
        )

        last_batch_id = len(self._cuts)
        for batch_id in range(1, last_batch_id + 1):
            for landing_dir, staging_dir in zip(self.landings, staging_dirs):
                if (batch_dir := f"{staging_dir}/instalment={batch_id}") in landing_dir:
                    landing_dir.reveal(batch_dir, str(batch_id))
            (job.finish if batch_id == last_batch_id else job.catch_up)(*streams)
            # Defer deletion until here: a restarted query lists its last micro-batch's files again.
            for landing_dir in self.landings:
                landing_dir.discard(str(batch_id - 1))
        for landing_dir, staging_dir in zip(self.landings, staging_dirs):
            landing_dir.discard(str(last_batch_id))
            landing_dir.discard(staging_dir)

    def _sized(self, job: Job) -> Job:
        if job.partitions:
            return job
        if isinstance(job, MicroBatchJob) and job.output_mode != "append":
            job = replace(
                job, state_partitions=job.state_partitions or self.state_partitions
            )
        return replace(job, partitions=self.partitions)

    def _land_first(self, table: DataFrame, landing_dir: Folder) -> None:
        landing_dir.publish(
            "0", self._writer(table.filter(self._order < self._cuts[0])).parquet
        )

    def _draft_the_rest(self, table: DataFrame, landing_dir: Folder) -> str:
        """Write the remaining batches in one pass to a staging directory hidden from the job."""
        remaining = self._numbered(table.filter(self._order >= self._cuts[0]))
        return landing_dir.draft(
            self._writer(remaining).partitionBy("instalment").parquet
        )

    def _numbered(self, table: DataFrame) -> DataFrame:
        bounds = {"_position": array_literal(list(map(str, self._cuts)), LongType())}
        with_position = table.withColumn("_position", self._order)
        return with_bucket_index(
            with_position, "instalment", bounds, len(self._cuts)
        ).drop("_position")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.option("maxRecordsPerFile", self._file_rows)


def _even_cuts(positions: DataFrame, row_count: int, parts: int) -> list[int]:
    """Return the lower bound of each range after the first. Empty input still yields one bound."""
    sample = sorted_sample(positions, row_count, parts * _SAMPLES_PER_BATCH).collect()
    values = [position for (position,) in sample] or [0]
    return sorted({values[len(values) * i // parts] for i in range(1, parts)})
