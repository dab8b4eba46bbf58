"""Read directories of UTF-8 text files. Lines end at LF, CRLF or CR; empty lines are kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per `line`. Large files are split across tasks."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream one row per `line` of each incoming file, with its source file and split offset."""
    return spark.readStream.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def count_lines(lines_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct `line` as `n`."""
    return lines_df.groupBy("line").agg(F.count("*").alias("n"))
