"""Split hot keys into contiguous ranges ("pieces") to parallelise order-dependent operations.

A window partitioned by key sends all of a key's rows to one task, and an unpartitioned window
sends the whole dataset to one task. Partitioning by key and piece removes this skew. Operators
then seed each piece with a small summary of the preceding pieces.

Range boundaries come from a small sample. They only affect load balancing, never the result.
They are embedded in the plan as literals, so a retried task sees the same pieces.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.operators.frames import (
    array_literal,
    sorted_sample,
    union_optional,
    with_bucket_index,
)
from gaugeflow.session import SHUFFLE_PARTITIONS_KEY

PIECE = "_piece"
_KEY_HASH = "_key_hash"

MIN_PIECE_ROWS_SETTING = "spark.gaugeflow.minPieceRows"
_MIN_PIECE_ROWS = 1000
_TASK_ROWS = 500_000
_PIECES_PER_PARTITION = 4
_SAMPLES_PER_PIECE = 16
# Limits the size of the collected sample and of the plan that embeds the boundaries.
_MAX_PIECES = 1 << 14


class Pieces:
    """Range boundaries that split each key's rows by `order`, whose columns must be non-null.

    The constructor samples the key and order columns. It also counts the rows first, unless
    `row_count` provides an estimate.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        if rows.isStreaming:
            raise ValueError(
                "this operator needs a table; gaugeflow.streaming has its stream form"
            )
        self.keys = list(keys)
        self.order = list(order)
        self._key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
        sort_keys_df = rows.select(self._key_hash.alias(_KEY_HASH), *order)
        self._row_count = sort_keys_df.count() if row_count is None else row_count
        boundaries = _find_hot_key_boundaries(sort_keys_df, self._row_count)
        self._cut_hashes = [key_hash for key_hash, _ in boundaries]
        self._cuts = array_literal(
            [sort_key for _, sort_key in boundaries], sort_keys_df.schema
        )

    @property
    def any_cut(self) -> bool:
        return bool(self._cut_hashes)

    @property
    def is_cut(self) -> Column:
        """Whether the row's key is split into multiple pieces."""
        return self._key_hash.isin(sorted(set(self._cut_hashes)))

    @property
    def last_piece(self) -> Column:
        """The index of the last piece for the row's key, or null if the key is not split."""
        last_index = {
            key_hash: index for index, key_hash in enumerate(self._cut_hashes, 1)
        }
        index_map = F.map_from_arrays(
            F.lit(list(last_index)), F.lit(list(last_index.values()))
        )
        return F.try_element_at(index_map, self._key_hash)

    @property
    def within(self) -> WindowSpec:
        """An ordered window over one piece. Summary rows have null order columns and sort first."""
        return Window.partitionBy(*self.keys, PIECE).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """A window over one key's summary rows, of which there are only a few per piece."""
        # With no keys, all summaries form one small group. A dummy partition expression avoids
        # Spark's unpartitioned window warning.
        return Window.partitionBy(*(self.keys or [F.expr(f"{PIECE} >= 0")]))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `PIECE` index column, which is non-decreasing in each key's sort order."""
        if self.keys and not self.any_cut:
            return rows.withColumn(PIECE, F.lit(0))
        range_cols = [_KEY_HASH, *self.order] if self.keys else self.order
        boundaries = {name: self._cuts[name] for name in range_cols}
        hashed_df = rows.withColumn(_KEY_HASH, self._key_hash)
        return with_bucket_index(
            hashed_df, PIECE, boundaries, len(self._cut_hashes)
        ).drop(_KEY_HASH)

    def with_summaries(
        self, rows: DataFrame, summary_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add `PIECE` and append the summary rows that `summary_fn` computes for split keys."""
        labelled_df = self.label(rows)
        return union_optional(
            labelled_df,
            summary_fn(labelled_df.filter(self.is_cut)) if self.any_cut else None,
        )

    def spread(self, rows: DataFrame, partition_col: str = PIECE) -> DataFrame:
        """Repartition by the keys and `partition_col`, scaling partitions with the row count.

        By default, Spark coalesces partitions by compressed size. That can give one task millions
        of narrow rows, too many for a stage that holds several sorts and hash tables at once.
        """
        spark = rows.sparkSession
        min_partitions = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        )
        num_partitions = max(min_partitions, ceil(self._row_count / _TASK_ROWS))
        # If no key is split, the piece index is a constant that Spark drops from window partitioning.
        columns = [*self.keys, partition_col] if self.any_cut else self.keys
        return rows.repartition(num_partitions, *columns) if columns else rows


def _find_hot_key_boundaries(sort_keys_df: DataFrame, row_count: int) -> list[Row]:
    """Pick evenly spaced boundaries from a sorted sample, for keys too large for one partition.

    Each boundary contains the key hash and the full sort key as JSON.
    """
    conf = sort_keys_df.sparkSession.conf
    num_partitions = int(conf.get(SHUFFLE_PARTITIONS_KEY))
    piece_count = min(
        num_partitions * _PIECES_PER_PARTITION,
        row_count // int(conf.get(MIN_PIECE_ROWS_SETTING, str(_MIN_PIECE_ROWS))),
        _MAX_PIECES,
    )
    if piece_count < 2:
        return []
    sample_df = sorted_sample(sort_keys_df, row_count, piece_count * _SAMPLES_PER_PIECE)
    sample = sample_df.select(_KEY_HASH, F.to_json(F.struct("*"))).collect()
    stride = max(1, len(sample) // piece_count)
    key_counts = Counter(key_hash for key_hash, _ in sample)
    skew_threshold = max(stride, len(sample) / num_partitions)
    return [
        row for row in sample[stride::stride] if key_counts[row[0]] > skew_threshold
    ]
