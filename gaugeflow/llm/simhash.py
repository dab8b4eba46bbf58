"""SimHash near-duplicate detection, using a similarity join on a grid of per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
their Hamming distance. The axes are split into groups. Points within distance d differ in at most
d groups, so they share a cell in one of the grids that omit d groups. Candidate pairs in a cell are
prefiltered by Manhattan distance, then verified by Hamming distance. There are no false negatives.
"""

from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeflow.llm.columns import (
    apply_row_udf,
    salt,
    get_unused_column_name,
    utf8_bytes,
    with_lookup_fields,
)
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.tiles import Pairs, find_links_within_cells
from gaugeflow.llm.words import iter_word_blocks
from gaugeflow.llm.workspace import Workspace

_SEED = 42
_SEGMENT_BITS = 2
_SEGMENT_MASK = (1 << _SEGMENT_BITS) - 1
_AXES = 64 // _SEGMENT_BITS
# Shuffling a row takes about as long as comparing this many pairs.
_PAIRS_PER_ROW = 20


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if over half the shingle hashes set it."""
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for _, words in iter_word_blocks(text.lower(), shingle_words - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int.from_bytes(
            xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 1000,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated
    as a single shingle. Null or blank text has fingerprint 0, which is matched like any other.
    Equal fingerprints are always linked, and rows that share an id count as one document. Rows with
    a null id get a null component. No other columns are returned, so text is never shuffled.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    simhash_fn = partial(simhash, shingle_words=shingle_words)
    fingerprint = apply_row_udf(simhash_fn, "bigint", utf8_bytes(text_column)).alias(
        "fingerprint"
    )
    doc_id = F.col(id_column).cast("bigint").alias("doc")
    fingerprints = workspace.store("fingerprints", docs.select(doc_id, fingerprint))

    # Deduplicate fingerprints before the join, representing each by its smallest document id.
    join_keys = {"fingerprint": F.col("fingerprint"), "salt": salt(docs, "doc")}
    nodes = fingerprints.filter("doc IS NOT NULL").groupBy("fingerprint")
    nodes = nodes.agg(
        F.min("doc").alias("node"), F.collect_set(join_keys["salt"]).alias("salt")
    )
    nodes = workspace.store("classes", nodes)
    links = link_similar_fingerprints(nodes.drop("salt"), max_distance, block_rows)
    labelled = nodes.join(connected_components(links), "node", "left")

    def resolve_component(match: Column) -> Column:
        component_id = F.coalesce(match["component"], match["node"])
        return F.struct(F.when(F.isnotnull("doc"), component_id).alias("component_id"))

    salted_lookup = labelled.withColumn("salt", F.explode("salt"))
    clusters = with_lookup_fields(
        fingerprints, salted_lookup, join_keys, resolve_component, ["component_id"]
    )
    return clusters.withColumnRenamed("doc", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep one row per `cluster_by_simhash` cluster (smallest id), plus all rows with a null id."""
    clusters = cluster_by_simhash(docs, id_column, text_column, **options)
    canonical_ids = clusters.filter(F.col(id_column) == F.col("component_id")).select(
        id_column
    )
    row_number_column = get_unused_column_name(docs)
    return (
        docs.join(canonical_ids, id_column, "left_semi")
        .withColumn(
            row_number_column,
            F.row_number().over(Window.partitionBy(id_column).orderBy(text_column)),
        )
        .filter(F.col(row_number_column) == 1)
        .drop(row_number_column)
        .transform(docs.filter(F.isnull(id_column)).unionByName)
    )


def link_similar_fingerprints(
    points: DataFrame, max_distance: int, block_rows: int = 1000
) -> DataFrame:
    """Connect `node`s whose distinct `fingerprint`s are within Hamming distance `max_distance`."""
    if not 0 <= max_distance < _AXES - 1:
        raise ValueError(f"max_distance must be from 0 to {_AXES - 2}")
    n_groups = _choose_group_count(points.count(), max_distance)
    popcount_exprs = [
        f"bit_count(shiftrightunsigned(fingerprint, {axis * _SEGMENT_BITS}) & {_SEGMENT_MASK})"
        for axis in range(_AXES)
    ]
    group_hashes = {
        f"group{n}": F.expr(f"xxhash64({', '.join(popcount_exprs[n::n_groups])})")
        for n in range(n_groups)
    }
    grids = enumerate(combinations(group_hashes, n_groups - max_distance))
    cells_sql = ", ".join(
        f"xxhash64({grid}, {', '.join(columns)})" for grid, columns in grids
    )
    members = points.withColumns(group_hashes).selectExpr(
        "node", "fingerprint", "1 AS copies", f"explode(array({cells_sql})) AS cell"
    )
    cell_sizes = members.groupBy("cell").agg(F.count("*").alias("cell_size"))
    workspace = Workspace(points.sparkSession, "grid")
    skewed_cells = workspace.store(
        "crowded", cell_sizes.filter(F.col("cell_size") > block_rows)
    )
    verifier = partial(_make_hamming_verifier, max_distance=max_distance)
    links = find_links_within_cells(
        members.join(skewed_cells, "cell", "left"), verifier, block_rows
    )
    return links.select("node", "root")


def _choose_group_count(n_points: int, max_distance: int) -> int:
    """Choose the number of axis groups with the lowest estimated shuffle and comparison cost.

    More groups give more grids with fewer points per cell. The choice does not affect the result.
    """
    collision_prob = comb(2 * _SEGMENT_BITS, _SEGMENT_BITS) / 4**_SEGMENT_BITS

    def estimate_cost(n_groups: int) -> float:
        neighbours = n_points * collision_prob ** (
            _AXES * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (_PAIRS_PER_ROW + neighbours / 2)

    return min(range(max_distance + 2, _AXES + 1), key=estimate_cost)


def _make_hamming_verifier(batch: pa.RecordBatch, max_distance: int):
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    shifts = np.arange(0, 64, _SEGMENT_BITS, dtype=np.uint64)
    points = np.bitwise_count(fingerprints[:, None] >> shifts & _SEGMENT_MASK).astype(
        np.int8
    )

    def verify(left: np.ndarray, right: np.ndarray) -> Pairs:
        is_candidate = (
            np.abs(points[left] - points[right]).sum(1, np.int8) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return left[is_match], right[is_match]

    return verify
