"""Pairwise comparison of rows within each cell, without shuffling pairs or overloading a task.

Skewed cells are hash-partitioned into blocks, and each pair of blocks forms a tile that can be
processed independently. Candidate pairs are generated inside the task in bounded batches, and the
output is one row per linked node in each tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrays import concat_ranges, mark_run_starts, union_sets

_PAIR_BATCH_SIZE = 1 << 14

Pairs = tuple[np.ndarray, np.ndarray]
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], Pairs]]
"""Takes a batch of members and returns a function that filters row index pairs to true matches."""


def find_links_within_cells(
    members: DataFrame, verifier: Verifier, block_rows: int
) -> DataFrame:
    """Return `node`, its union-find `root` and `n_links` for each linked member of each tile.

    `members` must have `cell`, `node`, `copies` (the number of rows the node represents) and
    `cell_size`, which may be null for cells of at most `block_rows` rows. Other columns are passed
    to the verifier. `n_links` is the sum of `copies` over the directly linked nodes.
    """
    n_blocks = F.ceil(F.coalesce("cell_size", F.lit(1)) / block_rows)
    tiled = (
        members.withColumn("own", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn(
            "tile", F.least("own", "other") * n_blocks + F.greatest("own", "other")
        )
        .withColumn("side", F.expr("tinyint(sign(own - other))"))
        .drop("own", "other", "cell_size")
    )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            verify = verifier(batch)
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy().astype(np.int64)
            roots = np.arange(len(batch))
            n_links = np.zeros(len(batch), np.int64)
            for candidates in _iter_candidate_pairs(batch):
                left, right = verify(*candidates)
                union_sets(roots, left, right)
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
            result = pa.record_batch(
                {"node": nodes, "root": nodes[roots], "n_links": n_links}
            )
            yield result.filter(n_links > 0)

    partitioned = tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "side"
    )
    return partitioned.mapInArrow(
        find_partition_links, "node bigint, root bigint, n_links bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_tile_start = np.flatnonzero(
            mark_run_starts(batch["cell"].to_numpy(), batch["tile"].to_numpy())
        )[-1]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        buffered = [batch.slice(last_tile_start)]
    yield from buffered


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield all pairs in single-block tiles and all cross-block pairs in two-block tiles."""
    cell, tile, side = (batch[name].to_numpy() for name in ("cell", "tile", "side"))
    row_indices = np.arange(len(batch))
    first_candidate = np.where(
        side == 0, row_indices + 1, _find_run_ends(cell, tile, side)
    )
    pair_counts = _find_run_ends(cell, tile) - first_candidate
    chunk_ids = np.cumsum(pair_counts) // _PAIR_BATCH_SIZE
    for chunk in np.split(row_indices, np.flatnonzero(mark_run_starts(chunk_ids))[1:]):
        yield np.repeat(chunk, pair_counts[chunk]), concat_ranges(
            first_candidate[chunk], pair_counts[chunk]
        )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal values."""
    is_run_start = mark_run_starts(*columns)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]
