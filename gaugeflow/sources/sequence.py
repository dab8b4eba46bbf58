"""A synthetic feed (`Number0`, `Number1` and so on) for generating load or testing a sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POLL_INTERVAL_S = 0.25


def generate_numbered_lines(
    spark: SparkSession, count: int, prefix: str = "Number"
) -> DataFrame:
    """Generate `count` rows of `idx` and `line` in parallel."""
    return _add_line_column(spark.range(count).toDF("idx"), prefix)


def stream_numbered_lines(
    spark: SparkSession, count: int, rows_per_second: int, prefix: str = "Number"
) -> DataFrame:
    """Stream `count` numbered lines at a limited rate, then idle until stopped."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return _add_line_column(
        rate_df.select(F.col("value").alias("idx")).filter(F.col("idx") < count), prefix
    )


def generate_lines(
    spark: SparkSession, output: str, checkpoint: str, count: int, rows_per_second: int
) -> None:
    """Write `count` numbered lines to `output` at a limited rate, as a feed that jobs can read."""
    lines_df = stream_numbered_lines(spark, count, rows_per_second)
    feed_df = lines_df.selectExpr(
        "idx AS seq", "line", "current_timestamp() AS arrival_time"
    )
    query = feed_df.writeStream.start(output, "parquet", checkpointLocation=checkpoint)
    try:
        while not query.awaitTermination(_POLL_INTERVAL_S):
            # The rate source's offset is the number of seconds of data it has generated.
            progress = query.lastProgress
            if (
                progress
                and int(progress.sources[0].endOffset) * rows_per_second >= count
            ):
                break
    finally:
        query.stop()


def _add_line_column(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumn("line", F.concat(F.lit(prefix), F.col("idx").cast("string")))
