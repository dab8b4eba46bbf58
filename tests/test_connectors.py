"""Source and sink tests. Kafka brokers are unreachable here, so only their options are checked."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from gaugeflow.sinks.database import Database, DatabaseTable
from gaugeflow.sinks.tables import KeyedTable, near
from gaugeflow.sinks.text_files import write_lines
from gaugeflow.sinks.topics import to_records, read_published, deduplicate_records
from gaugeflow.sinks.writers import JsonLinesWriter, write_rows
from gaugeflow.sources.feeds import TOPIC_RECORDS_SCHEMA
from gaugeflow.sources.text_files import read_lines
from gaugeflow.sources.topics import Topic, build_consumer_options, from_kafka
from gaugeflow.storage import SHARED_FOLDER_KEY, Folder
from gaugeflow.streaming.topics import PublishLines, RelayTopic
from tests.helpers import LandingZone, to_multiset, numbered, make_job_paths

pytestmark = pytest.mark.usefixtures("small_batches")


def test_scratch_folders_are_under_shared_folder(spark):
    assert Folder.scratch(spark, "x").path.startswith(spark.conf.get(SHARED_FOLDER_KEY))


def test_folder_deletes_only_files_it_created(spark, tmp_path):
    (tmp_path / "theirs").write_text("old")
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        folder.publish_text(name, "new")
        folder.discard(name)
    assert folder.names() == ["theirs"]
    assert folder.read_text("theirs") == "old"


def test_upsert_replaces_rows_and_compacts_folders(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    expected = {}
    for version, key in enumerate([1, None, 1, 2, None, 3, 1]):
        updates_df = spark.range(version, version + 1).select(
            F.lit(key).cast("int"), "id"
        )
        updates_df = updates_df.toDF("key", "v")
        table.upsert(updates_df, version)
        table.upsert(updates_df.withColumn("v", F.lit(-1)), version)
        expected[key] = version
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len(Folder(spark, str(tmp_path)).names()) == 3
    keys_df = spark.createDataFrame([(1,), (None,), (9,)], "key int")
    assert to_multiset(table.lookup(keys_df, before=6)) == to_multiset(
        [(1, 2), (None, 4)]
    )


@pytest.mark.parametrize(("stride", "count"), [(1, 100), (10_000, 200), (10_000, 6000)])
def test_time_range_pruning_retains_exactly_the_requested_times(spark, stride, count):
    times_df = spark.range(-count * stride, count * stride, stride)
    requested_df = times_df.filter(F.abs("id") > count * stride // 2)
    retained_rows = to_multiset(times_df.filter(near(requested_df, "id")))
    assert to_multiset(requested_df) <= retained_rows
    assert len(retained_rows) == requested_df.count()


def test_text_file_round_trip_preserves_lines(spark, tmp_path):
    texts = [
        "\N{ZERO WIDTH NO-BREAK SPACE}first",
        "",
        ' "a",b ',
        None,
        "x\r\ny\rz\n",
        "水",
    ]
    write_lines(
        numbered(spark, "line string", zip(texts)).coalesce(1), str(tmp_path / "text")
    )
    expected = [texts[0], "", ' "a",b ', "x", "y", "z", "", "水"]
    assert to_multiset(read_lines(spark, str(tmp_path / "text"))) == to_multiset(
        zip(expected)
    )


def test_topic_readers_see_only_committed_writes(spark, tmp_path):
    job = PublishLines(
        target=Topic("out", str(tmp_path / "out")),
        keyed=True,
        **make_job_paths(tmp_path),
    )
    job.catch_up(LandingZone(spark, tmp_path, "sensor_lines").add_lines("s1,1,2"))
    (committed_file,) = (tmp_path / "out").glob("*.parquet")
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    records_df = read_published(spark, job.target).drop("headers")
    assert to_multiset(records_df) == to_multiset([("out", b"s1", b"s1,1,2")])


def test_consumer_can_deduplicate_redelivered_records(spark):
    df_a, df_b = (
        to_records(spark.range(2), "out", F.lit("x"), producer, F.col("id"))
        for producer in "ab"
    )
    assert deduplicate_records(df_a.union(df_a)).count() == 2
    assert deduplicate_records(df_a.union(df_b)).count() == 4
    assert (
        deduplicate_records(
            df_a.withColumn("headers", F.slice("headers", 1, 0))
        ).count()
        == 2
    )


def test_kafka_consumer_options_and_schema(spark):
    assert build_consumer_options(
        Topic.parse("levels@kafka://a:1,b:1"), "team", "latest", True
    ) == {
        "kafka.bootstrap.servers": "a:1,b:1",
        "subscribe": "levels",
        "startingOffsets": "latest",
        "kafka.isolation.level": "read_committed",
        "kafka.group.id": "team",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = from_kafka(
        spark.createDataFrame([], kafka_schema), committed_only=True
    )
    assert records_df.dtypes == spark.createDataFrame([], TOPIC_RECORDS_SCHEMA).dtypes


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("a@kafka://x:1,y:1", "a@kafka://y:1"),
        ("a@/data/in", "a@/data/in/"),
        ("a@/in", "b@/in/b"),
    ],
)
def test_relay_rejects_overlapping_source_and_target(source, target):
    with pytest.raises(ValueError, match="must differ"):
        RelayTopic(
            source=Topic.parse(source), target=Topic.parse(target), checkpoint="unused"
        )


def test_write_rows_opens_one_writer_per_task_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        write_rows(
            spark.range(0, 30, numPartitions=3), JsonLinesWriter(tmp_path.as_uri())
        )
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        f"part-{n}.json" for n in range(3)
    ]
    assert to_multiset(spark.read.json(str(tmp_path))) == to_multiset(zip(range(30)))


def test_write_error_is_passed_to_writer_close(spark, tmp_path):
    class FailingWriter:
        def open(self, task):
            self.log = tmp_path / task

        def write(self, row):
            raise OSError("disk full")

        def close(self, error):
            self.log.write_text(str(error))

    with pytest.raises(PythonException, match="disk full"):
        write_rows(spark.range(0, 1, numPartitions=1), FailingWriter())
    assert (tmp_path / "part-0").read_text() == "disk full"


@pytest.fixture
def table(spark) -> DatabaseTable:
    database = replace(
        Database.of_session(spark, or_embedded=True), text_type="VARCHAR(400)"
    )
    return DatabaseTable(
        database, f"t_{uuid.uuid4().hex}", retry_pause_s=0, connections=2
    )


def inject_staging_faults(monkeypatch, failures: int, doublings: int = 9) -> list:
    """Make the first few staging attempts write duplicate rows (as retried tasks may) or fail."""
    original_append = DatabaseTable._append
    attempts = []

    def append_with_faults(self, df, table_name, text_type):
        original_append(self, df, table_name, text_type)
        if "seq" in df.columns:
            attempts.append(table_name)
            if len(attempts) <= doublings:
                original_append(self, df, table_name, text_type)
            if len(attempts) <= failures:
                original_append(self, df, "not a name", text_type)

    monkeypatch.setattr(DatabaseTable, "_append", append_with_faults)
    return attempts


def test_retried_or_repeated_load_inserts_each_row_exactly_once(
    spark, table, monkeypatch
):
    attempts = inject_staging_faults(monkeypatch, failures=3)
    for _ in range(2):
        input_df = numbered(
            spark, "id string, ts bigint", [("a ", -1), ("a ", -1), ("a", None)]
        )
        table.load(input_df, "seq", "first")
    assert len(attempts) == 4
    assert to_multiset(table.read(spark, "ts")) == to_multiset(
        [("a ", -1), ("a ", -1), ("a", None)]
    )


def test_load_restages_duplicated_rows_when_text_is_too_long_to_compare(
    spark, table, monkeypatch
):
    table = replace(table, database=replace(table.database, text_type=None))
    attempts = inject_staging_faults(monkeypatch, failures=0, doublings=1)
    table.load(
        numbered(spark, "id string, ts bigint", [("水" * 70_000, 1)]), "seq", "first"
    )
    assert len(attempts) == 2
    assert to_multiset(table.read(spark, "ts")) == to_multiset([("水" * 70_000, 1)])


def test_load_fails_after_three_retries_and_leaves_table_empty(
    spark, table, monkeypatch
):
    attempts = inject_staging_faults(monkeypatch, failures=9)
    with pytest.raises(Py4JJavaError):
        table.load(spark.range(1).selectExpr("id AS seq", "id AS ts"), "seq", "first")
    assert len(attempts) == 4
    assert table.read(spark, "ts").isEmpty()


def test_load_resumes_from_failed_slice(spark, table, monkeypatch):
    table = replace(table, slice_rows=10, retries=0)
    original_append = DatabaseTable._append
    attempts = []
    input_df = spark.range(30).selectExpr("id AS seq", "id % 5 AS ts")

    def fail_on_second_slice(self, df, table_name, text_type):
        attempts.extend([table_name] if "seq" in df.columns else [])
        original_append(
            self,
            df,
            "not a name" if attempts[1:2] == [table_name] else table_name,
            text_type,
        )

    monkeypatch.setattr(DatabaseTable, "_append", fail_on_second_slice)
    with pytest.raises(Py4JJavaError):
        table.load(input_df, "seq", "first")
    assert 0 < table.read(spark, "ts").count() < 30
    table.load(input_df, "seq", "first")
    assert len(attempts) == 4
    assert to_multiset(table.read(spark, "ts")) == to_multiset(input_df.drop("seq"))


def test_database_repr_omits_credentials():
    # The JDBC URL and password are dummy test values.
    assert "sesame" not in repr(
        Database("jdbc:x://db?password=sesame", {"password": "sesame"})
    )
