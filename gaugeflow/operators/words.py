"""Tokenization and word count operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import words


def tokenize(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Explode `text_col` into one row per `word`, with its 0-based position in `pos`."""
    return df.select("*", F.posexplode(words(text_col)).alias("pos", "word")).drop(
        text_col
    )


def count_words(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Return the count `n` of each `word` in a batch or streaming DataFrame."""
    return tokenize(df, text_col).groupBy("word").agg(F.count("*").alias("n"))
