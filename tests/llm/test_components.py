from itertools import pairwise
from random import Random

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.words import iter_word_blocks
from gaugeflow.session import session_settings
from tests.llm.corpora import find_connected_components


def test_finds_path_star_and_random_components_across_partitions(spark):
    rng = Random(1)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:300])]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(50)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (900, 900), (901, None)], "a bigint, b bigint"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = connected_components(edges_df).collect()
    connected_nodes = {node for edge in edges for node in edge}
    assert sorted(map(tuple, result)) == sorted(
        find_connected_components(connected_nodes, edges).items()
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(spark.range(0).selectExpr("id", "id AS other")).count()
        == 0
    )


def test_word_blocks_cover_long_text_with_exact_overlap():
    words = [b"w%d" % i for i in range(400_000)]
    blocks = list(iter_word_blocks(b" ".join(words), overlap=2))
    assert len(blocks) > 2
    assert all(block == words[offset : offset + len(block)] for offset, block in blocks)
    assert sum(len(block) - 2 for _, block in blocks) == len(words) - 2
