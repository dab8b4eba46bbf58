"""Jobs that read a feed once and fan out to multiple tables at `<output>/<name>`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.alerts import DEFAULT_THRESHOLD
from gaugeflow.operators.parsing import parse_numbers
from gaugeflow.operators.transforms import branch, split_by_tag, union_feeds, route
from gaugeflow.sinks.tables import read_appended
from gaugeflow.storage import Folder
from gaugeflow.streaming.job import LineJob
from gaugeflow.streaming.micro_batch import MicroBatch


@dataclass(frozen=True, kw_only=True)
class RouteBySensor(LineJob):
    """Route each sensor in `sensors` to its own table, and all other readings to `main`."""

    sensors: tuple[str, ...] = ("s1", "s2")

    def __post_init__(self):
        if "main" in self.sensors or not all(map(str.isalnum, self.sensors)):
            raise ValueError(f"cannot name a table after each of {self.sensors}")

    def on_valid(self, rows: DataFrame, batch: MicroBatch) -> None:
        routed = route(rows, {sensor: F.col("id") == sensor for sensor in self.sensors})
        _append_tables(
            batch, self.output, split_by_tag(routed, "route", [*self.sensors, "main"])
        )


@dataclass(frozen=True, kw_only=True)
class SplitEvenOdd(LineJob):
    """Split numbers into the `even` and `odd` tables using two independent filters."""

    feeds = ("number_lines",)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_numbers(lines)

    def on_valid(self, rows: DataFrame, batch: MicroBatch) -> None:
        filters = {"even": F.expr("num % 2 = 0"), "odd": F.expr("num % 2 != 0")}
        _append_tables(
            batch,
            self.output,
            split_by_tag(branch(rows, filters), "branch", list(filters)),
        )


@dataclass(frozen=True, kw_only=True)
class ThresholdAlerts(LineJob):
    """Write all readings to the `main` table, and those above `threshold` to `alert` as well."""

    threshold: int = DEFAULT_THRESHOLD

    def on_valid(self, rows: DataFrame, batch: MicroBatch) -> None:
        alerts = rows.filter(F.col("vc") > self.threshold)
        _append_tables(batch, self.output, {"main": rows, "alert": alerts})


def read_outputs(spark: SparkSession, output_dir: str, tag_col: str) -> DataFrame:
    """Union all tables under `output_dir`, with each row's source table name in `tag_col`."""
    folder = Folder(spark, output_dir)
    return union_feeds(
        {name: read_appended(spark, folder / name) for name in folder.names()}, tag_col
    )


def _append_tables(
    batch: MicroBatch, output_dir: str, tables: dict[str, DataFrame]
) -> None:
    for name, rows in tables.items():
        batch.append(f"{output_dir}/{name}", rows)
