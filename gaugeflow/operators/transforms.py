"""Row-level filter, explode, routing and union transforms for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_cases(
    df: DataFrame,
    cases: Sequence[tuple[Column, Sequence[Column]]],
    output_col: str = "item",
) -> DataFrame:
    """Explode each row into the values of its first matching case, with a 0-based index `pos`.

    Each case is a `(condition, values)` pair. Rows that match no case are dropped.
    """
    values = F.coalesce(
        *(F.when(condition, F.array(*items)) for condition, items in cases)
    )
    return df.select("*", F.posexplode(values).alias("pos", output_col))


def route(
    df: DataFrame,
    routes: Mapping[str, Column],
    default: str = "main",
    tag_col: str = "route",
) -> DataFrame:
    """Tag each row with its first matching route, or with `default` if none matches."""
    return df.withColumn(tag_col, F.coalesce(*_build_tag_exprs(routes), F.lit(default)))


def branch(
    df: DataFrame, branches: Mapping[str, Column], tag_col: str = "branch"
) -> DataFrame:
    """Emit one tagged copy of each row per matching branch, dropping rows that match none."""
    exploded_df = df.withColumn(
        tag_col, F.explode(F.array(*_build_tag_exprs(branches)))
    )
    return exploded_df.filter(F.isnotnull(tag_col))


def split_by_tag(
    df: DataFrame, tag_col: str, tags: Sequence[str]
) -> dict[str, DataFrame]:
    """Split `df` into one DataFrame per tag.

    Each result recomputes `df`. To use several of them, first write `df` partitioned by `tag_col`.
    """
    return {tag: df.filter(F.col(tag_col) == tag).drop(tag_col) for tag in tags}


def union_feeds(feeds: Mapping[str, DataFrame], tag_col: str = "feed") -> DataFrame:
    """Union feeds that have the same columns, tagging each row with its feed name."""
    tagged_dfs = (
        df.select(F.lit(feed_name).alias(tag_col), "*")
        for feed_name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _build_tag_exprs(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, tag) for tag, condition in conditions.items()]
