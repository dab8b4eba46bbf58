"""Helpers for reading corpus tables and selecting the held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.storage import Folder

# Spark does not divide files into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its first column if too small for one split per core."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/{name}.parquet").size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, df.columns[0]) if is_small else df


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag the 25% of documents whose labels are held out from training for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2
