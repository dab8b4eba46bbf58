"""Partitioning strategies for downstream systems that expect a specific data layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import string_hash


def partition_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition rows so equal keys share a partition. A hot key causes partition skew."""
    return df.repartition(num_partitions, *keys)


def partition_by_modulo(
    df: DataFrame, value: Column | str, num_partitions: int
) -> DataFrame:
    """Assign each row to partition `value` modulo `num_partitions`, which is never negative."""
    return df.repartitionById(
        num_partitions, F.pmod(value, F.lit(num_partitions)).cast("int")
    )


def partition_by_string_hash(
    df: DataFrame, text: Column | str, num_partitions: int, hash_col: str = "hash_code"
) -> DataFrame:
    """Add the JVM hash code of `text` and partition by that hash modulo `num_partitions`."""
    return partition_by_modulo(
        df.withColumn(hash_col, string_hash(text)), hash_col, num_partitions
    )


def partition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows across partitions in round-robin order."""
    return df.repartition(num_partitions)


def partition_randomly(
    df: DataFrame, num_partitions: int, unique_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Partition rows pseudo-randomly by a seeded hash of the columns that uniquely identify them.

    Unlike `rand()`, the hash assigns a row to the same partition when a task is retried.
    """
    return partition_by_modulo(
        df, F.xxhash64(F.lit(seed), *unique_cols), num_partitions
    )


def with_partition_id(df: DataFrame, output_col: str = "slot") -> DataFrame:
    """Add each row's Spark partition ID."""
    return df.withColumn(output_col, F.spark_partition_id())


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return the row count `n` of each non-empty partition (`slot`), to help diagnose skew."""
    return with_partition_id(df).groupBy("slot").agg(F.count("*").alias("n"))
