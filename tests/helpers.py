import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.feeds import FEED_SCHEMAS, stream_landing
from tests import odd_feeds


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_duckdb_query(query: str, data_dir: str) -> tuple[list[str], Counter]:
    """Run `query` in DuckDB with each feed as a view, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, to_multiset(result.fetchall())


def numbered(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` with a leading `seq` column starting at 1."""
    rows = [(seq, *row) for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(rows, f"seq bigint, {schema}")


def in_order(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(df.select("seq", *columns).collect(), key=lambda r: r[0])
    ]


def parse_reading(line: str) -> tuple[str, int, int] | None:
    match = re.match(r"([^,]*),([+-]?[0-9]+),([+-]?[0-9]+)(,|\Z)", line)
    if (
        match
        and -(2**63) <= int(match[2]) < 2**63
        and -(2**31) <= int(match[3]) < 2**31
    ):
        return match[1], int(match[2]), int(match[3])
    return None


class LandingZone:
    """A landing directory for one feed, to which tests write rows one file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path, feed: str):
        self.folder = base_dir / feed
        self._feed = feed
        self._seq = 0
        self.folder.mkdir()
        self.stream = stream_landing(spark, str(self.folder), FEED_SCHEMAS[feed])

    def add(self, rows: list[tuple]) -> DataFrame:
        file_index = len(list(self.folder.iterdir()))
        odd_feeds.write_feed_file(self.folder / "_unfinished", self._feed, rows)
        (self.folder / "_unfinished").rename(self.folder / f"{file_index}.parquet")
        return self.stream

    def add_lines(self, *lines: str, at_ms: int = 0) -> DataFrame:
        rows = [
            (seq, line, 1000 * at_ms) for seq, line in enumerate(lines, self._seq + 1)
        ]
        self._seq += len(lines)
        return self.add(rows)


def make_job_paths(base_dir: Path, *outputs: str) -> dict[str, str]:
    return {name: str(base_dir / name) for name in ("checkpoint", *outputs)}


def carried(spark: SparkSession, job, name: str) -> DataFrame:
    """Read the named state saved by the job's latest micro-batch."""
    versions = (Path(job.checkpoint) / "carried" / name).glob("[0-9]*")
    return spark.read.parquet(str(max(versions, key=lambda path: int(path.name))))
