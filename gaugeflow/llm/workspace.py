"""Storage for intermediate tables in a scratch directory shared by all executors."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import session_settings
from gaugeflow.storage import Folder

# Shuffle files are not read again once a table is written, so clean them up to free disk space.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Workspace:
    """Intermediate tables for one operator call. Storing a table truncates its lineage."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Folder.scratch(spark, purpose)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        with session_settings(spark, _WRITE_CONF):
            self._folder.publish(name, df.write.option("compression", "zstd").parquet)
        return spark.read.schema(df.schema).parquet(self._folder / name)

    def release(self, name: str) -> None:
        """Delete a stored table. It must not be read afterwards."""
        self._folder.discard(name)
