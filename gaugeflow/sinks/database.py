"""Exactly-once loads into a relational database over JDBC."""

import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from math import ceil
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import is_local
from gaugeflow.storage import Folder

log = logging.getLogger(__name__)

_JDBC_CONF_PREFIX = "spark.gaugeflow.jdbc"
_DATABASE_ERRORS = (Py4JJavaError, PySparkException)


class _Connection:
    """JDBC connection wrapper for statements that run outside Spark's reader and writer."""

    def __init__(self, jdbc_connection):
        self._jdbc = jdbc_connection

    def quoted(self, name: str) -> str:
        quote = self._jdbc.getMetaData().getIdentifierQuoteString()
        return quote + name.replace(quote, 2 * quote) + quote

    def execute(self, sql: str, *params: str) -> None:
        with self._prepared(sql, params) as statement:
            statement.executeUpdate()

    def finds(self, sql: str, *params: str) -> bool:
        with self._prepared(sql, params) as statement:
            return statement.executeQuery().next()

    def _prepared(self, sql: str, params: Sequence[str]) -> closing:
        statement = self._jdbc.prepareStatement(sql)
        for index, param in enumerate(params, 1):
            statement.setString(index, param)
        return closing(statement)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as `user`, `password` and `driver`.

    `text_type` overrides Spark's default SQL type for string columns.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str | None = None

    @classmethod
    def of_session(cls, spark: SparkSession, or_embedded: bool = False) -> Self:
        """Build a `Database` from `spark.gaugeflow.jdbc.url`, `.user`, `.password` and `.driver`.

        With `or_embedded`, a local session without a URL falls back to an in-memory Derby
        database, which is not visible to other processes.
        """
        keys = ("url", "user", "password", "driver")
        settings = {
            key: spark.conf.get(f"{_JDBC_CONF_PREFIX}.{key}", None) for key in keys
        }
        if url := settings.pop("url"):
            return cls(
                url,
                {key: value for key, value in settings.items() if value is not None},
            )
        if not (or_embedded and is_local(spark)):
            raise ValueError(
                f"set {_JDBC_CONF_PREFIX}.url to a database that all executors can reach"
            )
        # By default, Derby writes a log file to the working directory.
        disable_log = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.setProperty(*disable_log)
        return cls("jdbc:derby:memory:gaugeflow;create=true")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[_Connection]:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        jdbc_connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(jdbc_connection) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Connection(connection)
                connection.commit()
            finally:
                connection.rollback()


@dataclass(frozen=True)
class DatabaseTable:
    """A target table with no primary key, created if it does not exist.

    Spark commits each task's inserts separately, so a task or job retry would insert duplicates.
    Executors therefore write to a staging table in chunks of about `slice_rows` rows. A single
    transaction then copies the distinct rows to the target and records the chunk in `<name>_loads`.
    """

    database: Database
    name: str
    batch_size: int = 100
    retries: int = 3
    retry_pause_s: float = 1.0
    connections: int = 8
    slice_rows: int = 100_000

    def load(self, df: DataFrame, row_id_col: str, load_id: str) -> None:
        """Insert `df` in chunks, skipping those already committed under `load_id`.

        `row_id_col` distinguishes identical rows during staging and is not written to the target.
        """
        num_chunks = ceil(df.count() / self.slice_rows)
        if num_chunks <= 1:
            return self._load_slice(df, row_id_col, load_id)
        spark = df.sparkSession
        folder = Folder.scratch(df.sparkSession, "load")
        chunked_df = df.withColumn(
            "slice", F.pmod(F.xxhash64(row_id_col), F.lit(num_chunks))
        )
        temp_name = folder.draft(
            chunked_df.repartition("slice").write.partitionBy("slice").parquet
        )
        try:
            for name in Folder(spark, folder / temp_name).names():
                chunk_df = spark.read.schema(df.schema).parquet(
                    folder / f"{temp_name}/{name}"
                )
                repartitioned_df = chunk_df.repartition(self.connections, row_id_col)
                self._load_slice(
                    repartitioned_df, row_id_col, f"{load_id}/{name}/{num_chunks}"
                )
        finally:
            folder.discard(temp_name)

    def _load_slice(self, df: DataFrame, row_id_col: str, load_id: str) -> None:
        for attempt in range(self.retries + 1):
            try:
                return self._try_load(df, row_id_col, load_id)
            except _DATABASE_ERRORS:
                if attempt == self.retries:
                    raise
                log.warning("load %s into %s failed; trying again", load_id, self.name)
                time.sleep(self.retry_pause_s * 2**attempt)

    def read(self, spark: SparkSession, partition_col: str) -> DataFrame:
        """Read the table in parallel, split by the integer `partition_col` modulo `connections`."""
        with self.database.transaction(spark) as connection:
            quoted_col = connection.quoted(partition_col)
        predicates = [
            f"COALESCE(ABS(MOD({quoted_col}, {self.connections})), 0) = {remainder}"
            for remainder in range(self.connections)
        ]
        properties = dict(self.database.properties)
        url = self.database.url
        return spark.read.jdbc(
            url, self.name, predicates=predicates, properties=properties
        )

    def _try_load(self, df: DataFrame, row_id_col: str, load_id: str) -> None:
        spark = df.sparkSession
        target_df = df.drop(row_id_col)
        loads_table = f"{self.name}_loads"
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._append(
            spark.range(0).selectExpr("'' AS load_id"), loads_table, "VARCHAR(200)"
        )
        with self.database.transaction(spark) as connection:
            exists_sql = (
                f"SELECT 1 FROM {loads_table} WHERE {connection.quoted('load_id')} = ?"
            )
            if connection.finds(exists_sql, load_id):
                return
        self._append(target_df.limit(0), self.name, self.database.text_type)
        try:
            self._append(df, staging_table, self.database.text_type)
            with self.database.transaction(spark) as connection:
                connection.execute(f"INSERT INTO {loads_table} VALUES (?)", load_id)
                self._move_staged(
                    connection, staging_table, target_df.columns, row_id_col
                )
        finally:
            with suppress(*_DATABASE_ERRORS), self.database.transaction(
                spark
            ) as connection:
                connection.execute(f"DROP TABLE {staging_table}")

    def _move_staged(
        self,
        connection: _Connection,
        staging_table: str,
        columns: Sequence[str],
        row_id_col: str,
    ) -> None:
        # SELECT DISTINCT is expensive, so deduplicate only if a task has written twice. It fails
        # on text types that are not comparable, in which case the load is retried from the start.
        key = connection.quoted(row_id_col)
        duplicates_sql = (
            f"SELECT 1 FROM {staging_table} GROUP BY {key} HAVING COUNT(*) > 1"
        )
        source = (
            f"(SELECT DISTINCT * FROM {staging_table}) d"
            if connection.finds(duplicates_sql)
            else staging_table
        )
        col_list = ", ".join(map(connection.quoted, columns))
        connection.execute(
            f"INSERT INTO {self.name} ({col_list}) SELECT {col_list} FROM {source}"
        )

    def _append(self, df: DataFrame, table: str, text_type: str | None) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
        if string_cols and text_type:
            column_types = ", ".join(f"`{name}` {text_type}" for name in string_cols)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.database.url, table, "append", dict(self.database.properties))
