import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.queries import find_near_duplicate_documents
from gaugeflow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash,
    cluster_by_simhash,
)
from tests.helpers import to_multiset
from tests.llm import corpora


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", corpora.ascii_lower(text))
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return corpora.find_connected_components(fingerprints, edges)


def test_query_matches_reference(spark, recordings):
    data_dir = recordings / "sf0.001"
    fingerprints = {
        i: reference_simhash(text)
        for i, text in corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", cluster_id)
        for i, cluster_id in reference_components(fingerprints).items()
    ]
    assert to_multiset(
        find_near_duplicate_documents(spark, str(data_dir))
    ) == to_multiset(expected)
    assert any(i != cluster_id for i, _, cluster_id in expected)


def test_simhash_counts_every_shingle_in_long_text():
    text = corpora.generate_text(Random(0), 250_000)
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_grid_join_preserves_connectivity_in_dense_cells(spark, max_distance):
    rng = Random(max_distance)
    values = {0, 2**64 - 1, 2**63}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(60):
            centre ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            values |= {centre, centre ^ 1 << rng.randrange(64)}
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "node bigint, fingerprint bigint"
    )
    actual = dict(
        connected_components(
            link_similar_fingerprints(fingerprints_df, max_distance, 3)
        ).collect()
    )
    assert {
        node: actual.get(node, node) for node in fingerprints
    } == reference_components(fingerprints, max_distance)


def test_handles_edge_case_rows(spark):
    text = corpora.generate_text(Random(2), 900)
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (10, text + " x"),
        (None, text),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    fingerprints = {i: reference_simhash(t) for i, t in rows if i is not None}
    cluster_ids = reference_components(fingerprints)
    actual = [
        (i, value % 2**64, cluster_id)
        for i, value, cluster_id in cluster_by_simhash(docs_df).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (i, reference_simhash(t), cluster_ids.get(i)) for i, t in rows
    )
    assert (cluster_ids[2], cluster_ids[20]) == (0, 10)

    retained_rows = drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id = 3"))
    ).collect()
    assert to_multiset((row.doc_id,) for row in retained_rows) == to_multiset(
        (i,) for i in {None, *cluster_ids.values()}
    )
    assert corpora.conflicting_columns_preserved(retained_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpora.documents(spark, [])).count() == 0
