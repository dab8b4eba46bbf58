from itertools import combinations
from math import cos, inf, nan, sin

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.llm.embedding_dedup import cluster_embeddings
from gaugeflow.llm.queries import (
    NEAR_DUPLICATE_VECTORS_SQL,
    find_near_duplicate_vectors,
)
from tests.helpers import to_multiset, run_duckdb_query
from tests.llm import corpora


def make_clustered_vectors() -> list[list[float]]:
    """Generate noisy clusters, a chain of similar vectors, and exact duplicates.

    Similarities within a cluster fall on both sides of the threshold. Exact duplicates make up a
    third of all rows.
    """
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 16))
    noisy_vectors = centroids.repeat(10, 0) + 0.14 * rng.standard_normal((120, 16))
    chain = [[cos(0.15 * step), sin(0.15 * step), *[0.0] * 14] for step in range(15)]
    return [*noisy_vectors.tolist(), *chain, *[centroids[0].tolist()] * 68]


def test_link_counts_and_components_match_brute_force(spark):
    vectors = make_clustered_vectors()
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in combinations(range(len(normalized)), 2)
        if normalized[a] @ normalized[b] >= 0.98
    ]
    components = corpora.find_connected_components(range(len(normalized)), edges)
    expected = [
        (node, sum(node in edge for edge in edges), components[node])
        for node in components
    ]
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    assert to_multiset(
        cluster_embeddings(df, block_rows=3).drop("embedding")
    ) == to_multiset(expected)


def test_near_duplicates_match_reference_sql_on_edge_case_vectors(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
    ]
    vectors = [
        *make_clustered_vectors(),
        *(vector for vector in edge_cases for _ in range(6)),
    ]
    columns = {
        "vec_id": range(len(vectors), 0, -1),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": [(0, 1, None)[i % 3] for i in range(len(vectors))],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result_df = find_near_duplicate_vectors(spark, str(tmp_path))
    assert (result_df.columns, to_multiset(result_df)) == run_duckdb_query(
        NEAR_DUPLICATE_VECTORS_SQL, str(tmp_path)
    )


def test_handles_duplicate_rows_null_ids_and_extreme_norms(spark):
    rows = [
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    result = cluster_embeddings(corpora.with_conflicting_columns(df)).collect()
    actual = to_multiset((row.vec_id, row.n_links, row.component_id) for row in result)
    assert actual == to_multiset([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 0, None)])
    assert corpora.conflicting_columns_preserved(result)
    assert cluster_embeddings(df.limit(0)).count() == 0
