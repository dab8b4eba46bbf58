"""Write records to Kafka or to a file-backed topic.

A file-backed topic is exactly-once and exposes only committed writes. Spark's Kafka sink is not
transactional, so it may resend records after a crash. Every record therefore has `producer` and
`origin` headers, which consumers can use as a deduplication key; see `deduplicate_records`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.sources.topics import Topic

RECORD_SCHEMA = "topic string, key binary, value binary, headers array<struct<key string, value binary>>"

_PRODUCER, _ORIGIN = "producer", "origin"


def to_records(
    df: DataFrame,
    topic: str,
    value: Column,
    producer: str,
    origin: Column,
    key: Column | None = None,
) -> DataFrame:
    """Convert `df` to `RECORD_SCHEMA` with UTF-8 text. `origin` must be unique per `producer`."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            content.cast("string").cast("binary").alias("value"),
        )
        for name, content in ((_PRODUCER, F.lit(producer)), (_ORIGIN, origin))
    )
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(key).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def get_record_origin() -> Column:
    return _header(_ORIGIN)


def deduplicate_records(
    records_df: DataFrame, watermark_delay: str = "1 hour"
) -> DataFrame:
    """Deduplicate records by producer and origin, keeping all records that have no origin.

    Streams retain deduplication state for `watermark_delay` of processing time, so no record is
    dropped as late.
    """
    dedup_keys = [_PRODUCER, _ORIGIN]
    keyed_df = records_df.withColumns({name: _header(name) for name in dedup_keys})
    with_origin_df = keyed_df.filter(F.isnotnull(_ORIGIN))
    if records_df.isStreaming:
        watermarked_df = with_origin_df.withColumn(
            "_seen", F.current_timestamp()
        ).withWatermark("_seen", watermark_delay)
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).drop(
            "_seen"
        )
    else:
        deduped_df = with_origin_df.dropDuplicates(dedup_keys)
    return deduped_df.unionByName(keyed_df.filter(F.isnull(_ORIGIN))).drop(*dedup_keys)


def _header(name: str) -> Column:
    matching = F.filter("headers", lambda header: header["key"] == name)
    return F.get(matching, 0)["value"].cast("string")


def build_producer_options(topic: Topic) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": topic.brokers,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }


def build_topic_writer(records_df: DataFrame, topic: Topic) -> DataStreamWriter:
    """Build a stream writer that sends `RECORD_SCHEMA` records to `topic`."""
    if topic.brokers:
        return records_df.writeStream.format("kafka").options(
            **build_producer_options(topic)
        )
    return records_df.writeStream.format("parquet").option("path", topic.location)


def send_records(records_df: DataFrame, topic: Topic) -> None:
    """Send a batch DataFrame of `RECORD_SCHEMA` records to the topic's brokers."""
    records_df.write.format("kafka").options(**build_producer_options(topic)).save()


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read all completed writes to a topic as deduplicated `RECORD_SCHEMA` records."""
    if topic.brokers:
        options = {"kafka.bootstrap.servers": topic.brokers, "includeHeaders": "true"}
        reader = spark.read.format("kafka").options(subscribe=topic.name, **options)
        records_df = deduplicate_records(reader.load())
    else:
        records_df = spark.read.schema(RECORD_SCHEMA).parquet(topic.location)
    return records_df.select("topic", "key", "value", "headers")
