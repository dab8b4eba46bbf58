"""Word count queries: total, running, trending and approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.words import count_words, tokenize
from gaugeflow.plans import sql_fragments as sql
from gaugeflow.sinks.tables import (
    KeyedTable,
    read_appended,
    read_last_batch,
    materialize,
)
from gaugeflow.sources.feeds import read_feed
from gaugeflow.sources.text_files import read_lines
from gaugeflow.streaming.replay import Replay, create_job_paths
from gaugeflow.streaming.words import (
    FrequentWords,
    RunningWordCount,
    TrendingWords,
    WordTotals,
)


def count_words_in_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write word counts for the text files in `folder` to a new table at `output` and return it."""
    return materialize(count_words(read_lines(spark, folder)), output)


WORD_POSITIONS_SQL = f"SELECT seq, pos, word FROM {sql.WORDS}"


def word_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each line into words with their positions in the line."""
    return tokenize(read_feed(spark, sf_dir, "text_lines").select("seq", "line"))


RUNNING_WORD_COUNTS_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
FROM {sql.WORDS}
"""


def running_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each occurrence of a word with its running count."""
    job = RunningWordCount(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "text_lines").through(job)
    return read_appended(spark, job.output)


WORD_TOTALS_SQL = f"SELECT word, count(*) AS n FROM {sql.WORDS} GROUP BY word"


def word_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total count per word, maintained across a job restart."""
    job = WordTotals(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "text_lines").through(job)
    return KeyedTable(spark, job.output, job.keys).read()


TRENDING_WORDS_SQL = sql.top_two(
    "word",
    f"""(
    SELECT word, {sql.floor_to(sql.ARRIVAL_S, 5)} + unnest([5, 10]) AS window_end
    FROM {sql.WORDS} WHERE word <> '')""",
)


def trending_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two most frequent words per 10 s arrival-time window, sliding every 5 s."""
    job = TrendingWords(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "text_lines", order=F.unix_millis("arrival_time")).through(
        job
    )
    return read_appended(spark, job.output)


def frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate counts for the heavy hitters: words making up at least 0.1% of the stream."""
    job = FrequentWords(**create_job_paths(spark, "output"))
    Replay.of(spark, sf_dir, "text_lines").through(job)
    return read_last_batch(spark, job.output)
