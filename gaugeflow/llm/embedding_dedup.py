"""Find near-duplicate vectors with random-hyperplane LSH, exact cosines and connected components.

Each hash table assigns a vector to a cell (LSH bucket) by the signs of its random projections
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Vectors are shuffled
only to cells with multiple members, and a pair is verified only in the first table where it collides.
"""

from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log, pi
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import alias_columns, salt, with_lookup_fields
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.tiles import Pairs, find_links_within_cells
from gaugeflow.llm.workspace import Workspace

_SPARE_BITS = 2
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SignHashes:
    """Random-hyperplane LSH with `tables` hash tables and `bits` sign bits per hash."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> Self:
        """Size for a few cells per vector and a false negative rate of at most `miss_rate`."""
        bits = n_vectors.bit_length() + _SPARE_BITS
        collision_prob = min((1 - acos(threshold) / pi) ** bits, 1 - miss_rate)
        return cls(ceil(log(miss_rate) / log(1 - collision_prob)), bits, seed)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of hashes per vector. Trailing zero padding does not affect them."""
        shape = unit_vectors.shape[1], self.tables * self.bits
        planes = np.random.default_rng(self.seed).standard_normal(shape)
        batches = np.array_split(
            unit_vectors, len(unit_vectors) // _VECTOR_BATCH_SIZE + 1
        )
        signs = (
            (batch @ planes > 0).reshape(-1, self.tables, self.bits)
            for batch in batches
        )
        return np.concatenate([batch @ (1 << np.arange(self.bits)) for batch in signs])


def cluster_embeddings(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    *,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    block_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Add `n_links` (count of directly linked rows) and `component_id` (the component's minimum id).

    Two rows are linked if their vectors have the same dimension and a cosine similarity of at least
    `threshold`, and their `within` values match. A pair exactly at the threshold is missed with
    probability `miss_rate`, and more similar pairs less often. Identical vectors are always linked,
    including in duplicate rows. A row has no links if its id or `within` value is null, or if its
    vector is null, empty, all zeros or contains a null or non-finite element.
    """
    workspace = Workspace(df.sparkSession, "embeddings")
    vector = F.col(vector_column)
    row_id = F.col(id_column).cast("bigint")
    scope = F.lit(0) if within is None else F.col(within)
    is_valid = (
        row_id.isNotNull() & scope.isNotNull() & F.exists(vector, lambda x: x != 0)
    )
    is_valid &= F.forall(vector, lambda x: F.abs(x) < float("inf"))

    # Deduplicate identical vectors before LSH, keeping the minimum id as the representative.
    join_keys = {
        "digest": F.when(is_valid, F.xxhash64(scope, vector)),
        "check": F.xxhash64(F.lit(1), vector, scope),
        "salt": salt(df, row_id),
    }
    distinct_vectors = (
        df.filter(is_valid)
        .select(
            *alias_columns(join_keys | {"scope": scope, "vector": vector, "id": row_id})
        )
        .groupBy("digest", "check", "scope", "vector")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salt"),
        )
    )
    distinct_vectors = workspace.store("classes", distinct_vectors)
    hashes = SignHashes.sized(distinct_vectors.count(), threshold, miss_rate, seed)
    make_verifier = partial(_make_cosine_verifier, hashes=hashes, threshold=threshold)
    candidates = _find_lsh_candidates(distinct_vectors, hashes, workspace)
    links = workspace.store(
        "links", find_links_within_cells(candidates, make_verifier, block_rows)
    )
    workspace.release("cells")
    workspace.release("shared")

    def build_cluster_fields(matched: Column) -> Column:
        n_links = F.coalesce(matched["n_links"], F.lit(0)) + F.coalesce(
            matched["copies"] - 1, F.lit(0)
        )
        component_id = F.coalesce(matched["component"], matched["node"], row_id)
        return F.struct(n_links.alias("n_links"), component_id.alias("component_id"))

    cluster_lookup = (
        distinct_vectors.drop("scope", "vector")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumn("salt", F.explode("salt"))
    )
    return with_lookup_fields(
        df, cluster_lookup, join_keys, build_cluster_fields, ["n_links", "component_id"]
    )


def _find_lsh_candidates(
    distinct_vectors: DataFrame, hashes: SignHashes, workspace: Workspace
) -> DataFrame:
    """Return one row per vector for each hash table in which it collides with another vector."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(hashes.of(_normalise_vectors(vectors))), pa.list_(pa.int64())
        )

    def compute_cell_id(sign_hash: Column, table: Column) -> Column:
        return F.xxhash64(table, sign_hash, "scope", F.size("vector"))

    hashed = distinct_vectors.withColumn("signs", hash_vectors("vector"))
    cells = workspace.store(
        "cells",
        hashed.select("node", F.transform("signs", compute_cell_id).alias("cells")),
    )
    members = cells.select("node", F.posexplode("cells").alias("table", "cell"))
    members = members.withColumn("salt", salt(members, "node"))
    cell_sizes = members.groupBy("cell").agg(
        F.count("*").alias("cell_size"), F.collect_set("salt").alias("salt")
    )
    candidate_cells = workspace.store(
        "shared",
        cell_sizes.filter("cell_size > 1").withColumn("salt", F.explode("salt")),
    )
    vectors = distinct_vectors.select("node", "copies", "vector")
    return (
        members.join(candidate_cells, ["cell", "salt"])
        .drop("salt")
        .join(vectors, "node")
    )


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the L2-normalised vectors as a float64 matrix, right-padding shorter ones with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _make_cosine_verifier(batch: pa.RecordBatch, hashes: SignHashes, threshold: float):
    unit_vectors = _normalise_vectors(batch["vector"])
    table_ids = batch["table"].to_numpy()
    hashes_by_table = np.ascontiguousarray(hashes.of(unit_vectors).T)

    def verify(left: np.ndarray, right: np.ndarray) -> Pairs:
        for table_id, table_hashes in enumerate(
            hashes_by_table[: table_ids[left].max(initial=0)]
        ):
            is_new_pair = (table_hashes[left] != table_hashes[right]) | (
                table_ids[left] <= table_id
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_linked = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= threshold
        )
        return left[is_linked], right[is_linked]

    return verify
