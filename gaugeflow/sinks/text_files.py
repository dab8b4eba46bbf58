"""UTF-8 text file sinks: batch writes and a rolling archive partitioned by hour."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.functions.clock import NETWORK_TIMEZONE, format_hour
from gaugeflow.storage import Folder

_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_PARTITION_ID = 1 << 33
_MAX_OPEN_HOURS = 64


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write each non-null value of `line_col` as an LF-terminated line to a new directory.

    Readers strip a byte order mark (BOM) at the start of a file. If a file's first line begins
    with that character, an extra BOM is prepended to preserve it.
    """
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID == 0
    bom = F.when(
        is_first_line & F.col(line_col).startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    df.filter(F.isnotnull(line_col)).select(
        F.concat(bom.otherwise(""), line_col)
    ).write.text(path)


def build_archive_writer(
    lines_df: DataFrame,
    path: str,
    max_file_bytes: int,
    timezone: str = NETWORK_TIMEZONE,
) -> DataStreamWriter:
    """Build a stream writer that archives lines by `arrival_time` in `<path>/bucket=yyyy-MM-dd--HH`.

    A file holds at most `max_file_bytes`, or one oversized line, and never spans micro-batches.
    Readers use the sink's metadata log, so they see a file only after its micro-batch commits.
    """
    hourly_df = lines_df.select(
        format_hour("arrival_time", timezone).alias("bucket"), "line"
    ).fillna("")
    # Spark rolls files only by row count, so pack each file's lines into a single row.
    files_df = hourly_df.mapInArrow(
        partial(_pack_lines_into_files, limit=max_file_bytes),
        "bucket string, text string",
    )
    writer = files_df.writeStream.format("text").partitionBy("bucket")
    return writer.options(path=path, maxRecordsPerFile=1)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each committed file as one row of `value` and `bucket`. Rolling keeps files small."""
    return spark.read.schema("value string, bucket string").text(path, wholetext=True)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read `bucket` and `line` from all committed files. Filters on `bucket` prune partitions."""
    files_df = read_archive_files(spark, path)
    if not Folder(spark, path).names():
        files_df = spark.createDataFrame([], files_df.schema)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return files_df.filter("value != ''").select(
        "bucket", F.explode(lines).alias("line")
    )


def _pack_lines_into_files(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def flush(bucket: str, size: int) -> pa.RecordBatch:
        text, buffers[bucket] = buffers[bucket][: size - 1], buffers[bucket][size:]
        return pa.record_batch(
            {"bucket": [bucket], "text": pa.array([text]).view(pa.string())}
        )

    buffers = defaultdict(bytes)
    for batch in chain(batches, [None]):
        if batch is not None:
            by_hour = pa.table(batch).group_by("bucket", use_threads=False)
            by_hour = by_hour.aggregate([("line", "list")])
            texts = pc.binary_join(by_hour["line_list"], "\n").cast(pa.binary())
            for bucket, text in zip(by_hour["bucket"].to_pylist(), texts.to_pylist()):
                buffers[bucket] += text + b"\n"
                while len(text := buffers[bucket]) > limit:
                    yield flush(
                        bucket, max(text.rfind(b"\n", 0, limit), text.find(b"\n")) + 1
                    )
        if batch is None or len(buffers) > _MAX_OPEN_HOURS:
            yield from [
                flush(bucket, len(text)) for bucket, text in buffers.items() if text
            ]
            buffers.clear()
