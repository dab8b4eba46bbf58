"""Partitioning strategies applied to the feeds. `slot` is each row's actual partition ID."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import layout
from gaugeflow.operators.parsing import select_valid_rows, parse_numbers
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sources.feeds import read_feed

NUM_PARTITIONS = 24


def readings_by_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition readings by sensor ID, so that each sensor's rows are co-located."""
    readings_df = read_feed(spark, sf_dir, "readings").drop("arrival_time")
    return layout.with_partition_id(
        layout.partition_by_key(readings_df, ["id"], NUM_PARTITIONS)
    )


def readings_spread_evenly(
    spark: SparkSession, sf_dir: str, randomize: bool = False
) -> DataFrame:
    """Partition readings round-robin, or randomly if `randomize` is set, regardless of sensor."""
    readings_df = read_feed(spark, sf_dir, "readings").drop("arrival_time")
    if randomize:
        return layout.with_partition_id(
            layout.partition_randomly(readings_df, NUM_PARTITIONS, ["seq"])
        )
    return layout.with_partition_id(
        layout.partition_round_robin(readings_df, NUM_PARTITIONS)
    )


TICKS_BY_REMAINDER_SQL = f"""
SELECT seq, num, (num % {NUM_PARTITIONS} + {NUM_PARTITIONS}) % {NUM_PARTITIONS} AS slot
FROM {sql.valid_numbers("number_lines")}
"""


def ticks_by_remainder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition valid ticks by `num` modulo `NUM_PARTITIONS`."""
    ticks_df = select_valid_rows(
        parse_numbers(read_feed(spark, sf_dir, "number_lines"))
    ).select("seq", "num")
    return layout.with_partition_id(
        layout.partition_by_modulo(ticks_df, "num", NUM_PARTITIONS)
    )


def lines_by_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition lines by the JVM hash code of their text."""
    lines_df = read_feed(spark, sf_dir, "text_lines")
    partitioned_df = layout.partition_by_string_hash(lines_df, "line", NUM_PARTITIONS)
    return layout.with_partition_id(partitioned_df.select("seq", "hash_code"))
