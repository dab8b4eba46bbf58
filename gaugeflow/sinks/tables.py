"""Parquet tables with exactly-once writes, identified by batch ID or version.

Each write is committed atomically to its own directory. A replayed write, such as a micro-batch
that Spark reruns after a crash, is a no-op because its directory already exists.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.operators.frames import semi_join, anti_join, union_optional
from gaugeflow.operators.ranking import top_n_per_group
from gaugeflow.storage import Folder

_VERSION = "_version"
_MAX_RANGES = 64
_MAX_SPANS = 4096


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append `rows` to the table at `path` as the partition `batch=<batch_id>`."""
    Folder(rows.sparkSession, path).publish(f"batch={batch_id}", rows.write.parquet)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of all batches."""
    return spark.read.parquet(path).drop("batch")


def read_last_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest batch of a table in which each batch is a full snapshot."""
    folder = Folder(spark, path)
    latest_batch = max(
        folder.names(), key=lambda name: int(name.removeprefix("batch="))
    )
    return spark.read.parquet(folder / latest_batch)


def materialize(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new table and read it back to avoid recomputation."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def near(lookup_df: DataFrame, time_col: str, period_s: int = 3600) -> Column:
    """Build a Parquet pushdown predicate covering all non-null `time_col` values in `lookup_df`.

    It consists of a few ranges of epoch seconds that exclude the widest gaps between the values.
    """
    periods = lookup_df.dropna(subset=time_col).groupBy(
        F.floor(F.col(time_col) / float(period_s))
    )
    spans = periods.agg(F.min(time_col), F.max(time_col)).take(_MAX_SPANS + 1)
    if len(spans) > _MAX_SPANS:
        return near(lookup_df, time_col, period_s * _MAX_RANGES)
    lows, highs = (sorted(span[index] for span in spans) for index in (1, 2))
    gaps = nlargest(
        _MAX_RANGES - 1, zip(highs, lows[1:]), key=lambda gap: gap[1] - gap[0]
    )
    ranges = batched(sorted(chain(lows[:1], highs[-1:], *gaps)), 2)
    conditions = (
        F.expr(f"`{time_col}` BETWEEN {low} AND {high}") for low, high in ranges
    )
    return reduce(or_, conditions, F.lit(False))


@dataclass(frozen=True)
class SeenKeysTable:
    """An append-only table of `keys`, range-partitioned on the last key, which is an integer.

    Used for deduplication across batches. Lookups read only the partitions they need.
    """

    name: str
    keys: tuple[str, ...]
    period_length: int

    def add(self, rows: DataFrame, path: str, batch_id: int) -> None:
        """Write keys to `<path>/period=<n>/batch=<batch_id>`, skipping existing partitions."""
        folder = Folder(rows.sparkSession, path)
        keys_df = rows.select(*self.keys, self._period()).hint("rebalance", "period")
        temp_name = folder.draft(keys_df.write.partitionBy("period").parquet)
        for period in Folder(folder.spark, folder / temp_name).names():
            if (
                f"batch={batch_id}"
                not in Folder(folder.spark, folder / period).create()
            ):
                folder.reveal(f"{temp_name}/{period}", f"{period}/batch={batch_id}")
        folder.discard(temp_name)

    def missing(self, rows: DataFrame, path: str, before: int) -> DataFrame:
        """Return the rows whose keys were not added by any batch with an ID below `before`."""
        folder = Folder(rows.sparkSession, path)
        periods = (
            rows.select(self._period()).distinct().toLocalIterator() if before else []
        )
        paths = [
            folder / name
            for (period,) in periods
            if (name := f"period={period}") in folder
        ]
        if not paths:
            return rows
        schema = StructType([rows.schema[key] for key in self.keys]).add(
            "batch", "long"
        )
        stored_df = (
            folder.spark.read.schema(schema).option("basePath", path).parquet(*paths)
        )
        seen_df = semi_join(
            stored_df.filter(F.col("batch") < before), rows.select(*self.keys)
        )
        return anti_join(rows, seen_df.select(*self.keys))

    def _period(self) -> Column:
        return F.expr(f"`{self.keys[-1]}` DIV {self.period_length} AS period")


class KeyedTable:
    """A merge-on-read table with one current row per key and upserts versioned from 0.

    An upsert writes only the changed rows, to a directory named `<first>-<last>` for its version
    range, and readers take the latest row per key. Every `fan_in`-th upsert also compacts the
    directories written since the last compaction. This repeats at each higher tier, which keeps
    the number of directories small.

    If `time_key` names a key column in epoch seconds, files are sorted by it so that lookups can
    skip irrelevant time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time_key: str | None = None,
        fan_in: int = 8,
    ):
        self.keys = list(keys)
        self._time_key = time_key
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        self._absorbed: list[str] = []

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        names = self._current_folders()
        if not names:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self._newest(self._load(names), len(names)).drop(_VERSION)

    def lookup(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Return rows matching `lookup_df` on a full or partial key, or None if nothing is written.

        If `before` is set, only earlier versions are read.
        """
        names = self._current_folders(before)
        if not names:
            return None
        df = self._load(names)
        if self._time_key:
            df = df.filter(near(lookup_df, self._time_key))
        return self._newest(semi_join(df, lookup_df), len(names)).drop(_VERSION)

    def next_version(self) -> int:
        return max(
            (_parse_version_range(name)[1] + 1 for name in self._folder.names()),
            default=0,
        )

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert `changes_df`, which has one row per key, unless `version` is already committed."""
        if version < self.next_version():
            return
        # Directories compacted by the previous upsert were retained for in-flight readers.
        for name in self._absorbed:
            self._folder.discard(name)
        num_versions = 1
        while (version + 1) % (num_versions * self._fan_in) == 0:
            num_versions *= self._fan_in
        first = version + 1 - num_versions
        to_compact = [
            name
            for name in self._current_folders()
            if _parse_version_range(name)[0] >= first
        ]
        df = changes_df.withColumn(_VERSION, F.lit(version).cast("bigint"))
        df = self._newest(
            union_optional(df, self._load(to_compact)), len(to_compact) + 1
        )
        if self._time_key:
            df = df.sortWithinPartitions(self._time_key)
        self._folder.publish(f"{first:010}-{version:010}", df.write.parquet)
        self._absorbed = to_compact

    def _current_folders(self, before: int | None = None) -> list[str]:
        """List the directories not superseded by compaction, newest first."""
        current = []
        for name in sorted(
            self._folder.names(), key=lambda name: -_parse_version_range(name)[1]
        ):
            first, last = _parse_version_range(name)
            if before is None or last < before:
                current.append(name)
                before = first
        return current

    def _load(self, names: Sequence[str]) -> DataFrame | None:
        paths = [self._folder / name for name in names]
        return self._folder.spark.read.parquet(*paths) if paths else None

    def _newest(self, rows: DataFrame, folder_count: int) -> DataFrame:
        if folder_count == 1:
            return rows
        return top_n_per_group(rows, self.keys, [F.desc(_VERSION)], 1).drop("rnk")


def _parse_version_range(folder_name: str) -> tuple[int, int]:
    first, last = folder_name.split("-")
    return int(first), int(last)
