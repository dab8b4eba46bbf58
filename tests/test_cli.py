"""End-to-end CLI tests, from input files to output tables."""

import os
import time

import pytest

from gaugeflow.cli import JOBS, main
from gaugeflow.operators.repair import WINDOW_KEY
from gaugeflow.plans.rankings import TOP_EVENT_LEVELS_SQL
from gaugeflow.plans.repair import COMPLETED_WINDOWS_SQL
from gaugeflow.sinks.tables import KeyedTable, read_appended
from gaugeflow.sinks.text_files import read_archive
from tests.helpers import LandingZone, to_multiset, run_duckdb_query

pytestmark = pytest.mark.usefixtures("small_batches")


def run(command: str) -> None:
    main(command.split())


def test_every_job_prints_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            run(f"{name} --help")
        assert "--checkpoint" in capsys.readouterr().out


def test_default_command_ranks_event_levels(spark, odd_dir, tmp_path):
    run(f"--input {odd_dir}/events.parquet --output {tmp_path}/top")
    assert (
        to_multiset(spark.read.parquet(f"{tmp_path}/top"))
        == run_duckdb_query(TOP_EVENT_LEVELS_SQL, odd_dir)[1]
    )


def test_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.txt").write_text("low tide\nhigh tide  \n")
    (tmp_path / "in/2.txt").write_text("Tide\n")
    run(f"count-words --input {tmp_path}/in --output {tmp_path}/out")
    expected = [("low", 1), ("high", 1), ("tide", 2), ("Tide", 1)]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)


def test_jobs_chain_from_text_files_to_rankings(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in (("b", "s,1,7\ns,2,8\ns,3,8\n"), ("a", "s,4,9\ns,3,7\njunk\n")):
        (tmp_path / "in" / name).write_text(text)
        run(
            f"receive-lines --input {tmp_path}/in --output {tmp_path}/lines"
            f" --checkpoint {tmp_path}/received --mode catch-up"
        )
    run(
        f"top-levels --input {tmp_path}/lines --output {tmp_path}/top --rejects {tmp_path}/bad"
        f" --checkpoint {tmp_path}/ranked --mode finish"
        " --size-s 4 --slide-s 4 --disorder-s 0 --top 1"
    )
    assert to_multiset(read_appended(spark, f"{tmp_path}/top")) == to_multiset(
        [(4, 1, 8, 2), (8, 1, 9, 1)]
    )
    assert to_multiset(
        read_appended(spark, f"{tmp_path}/bad").select("seq", "line")
    ) == to_multiset([(6, "junk")])


@pytest.mark.parametrize("mode", ["batch", "catch-up --max-files 1"])
def test_running_word_count_supports_batch_and_streaming(spark, tmp_path, mode):
    landing = LandingZone(spark, tmp_path, "text_lines")
    landing.add_lines("a b")
    landing.add_lines("a")
    os.utime(landing.folder / "0.parquet", (0, time.time() - 60))
    run(
        f"running-word-count --input {landing.folder} --output {tmp_path}/out"
        f" --checkpoint {tmp_path}/checkpoint --mode {mode}"
    )
    expected = [(1, 0, "a", 1), (1, 1, "b", 1), (2, 0, "a", 2)]
    assert to_multiset(read_appended(spark, f"{tmp_path}/out")) == to_multiset(expected)


def test_generated_lines_respect_count_and_rate_limits_and_can_be_archived(
    spark, tmp_path
):
    start_time = time.monotonic()
    run(
        f"generate-lines --output {tmp_path}/lines --checkpoint {tmp_path}/generated"
        " --count 11 --rows-per-second 4"
    )
    assert time.monotonic() - start_time >= 11 / 4
    run(
        f"archive-lines --input {tmp_path}/lines --output {tmp_path}/archive"
        f" --checkpoint {tmp_path}/archived --mode catch-up"
    )
    archived_df = read_archive(spark, f"{tmp_path}/archive").select("line")
    assert to_multiset(archived_df) == to_multiset(
        (f"Number{number}",) for number in range(11)
    )


def test_job_accepts_custom_schema_and_column_names(spark, tmp_path):
    schema = "seq:long,site:long,at:long,depth:int"
    rows = [
        (1, 2**60, 5, 3),
        (2, 2**60, 6, None),
        (3, 2**60, 7, 4),
        (4, 2**60 + 1, 7, 9),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in")
    command = (
        f"running-totals --input {tmp_path}/in --output {tmp_path}/out --checkpoint {tmp_path}/ck"
        " --key-column site --time-column at --value-column depth --mode catch-up --schema"
    )
    main([*command.split(), schema.replace(":", " ")])
    expected = [(1, 2**60, 1, 3), (3, 2**60, 2, 7), (4, 2**60 + 1, 1, 9)]
    assert to_multiset(read_appended(spark, f"{tmp_path}/out")) == to_multiset(expected)


def test_relay_copies_source_topic_to_target(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "topic_records")
    landing.add(
        [(topic, 0, 0, None, b"x", 0, True, 0) for topic in ("levels", "notes")]
    )
    run(
        f"relay-topic --source levels@{landing.folder} --target copy@{tmp_path}/copy"
        f" --checkpoint {tmp_path}/checkpoint --mode catch-up"
    )
    relayed_df = read_appended(spark, f"{tmp_path}/copy")
    assert to_multiset(relayed_df.select("topic", "value")) == to_multiset(
        [("copy", b"x")]
    )


def test_merge_late_rows_is_idempotent(spark, odd_dir, tmp_path):
    table_args = f"--windows {tmp_path}/windows --late {tmp_path}/late"
    columns, expected = run_duckdb_query(COMPLETED_WINDOWS_SQL, odd_dir)
    windows = KeyedTable(spark, f"{tmp_path}/windows", WINDOW_KEY)
    run(f"publish-windows --input {odd_dir}/readings.parquet {table_args}")
    assert to_multiset(windows.read().select(columns)) != expected
    with pytest.raises(ValueError, match="published already"):
        run(f"publish-windows --input {odd_dir}/readings.parquet {table_args}")
    for _ in range(2):
        run(f"merge-late-rows {table_args}")
        assert to_multiset(windows.read().select(columns)) == expected
