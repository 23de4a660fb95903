"""Tests that compare the graph algorithms with reference implementations."""

from random import Random

import numpy as np
import pytest

from ticketlake.operators import graphs
from ticketlake.operators.graphs import connected_components, page_rank


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    components: dict[int, set[int]] = {}
    for source, target in edges:
        if source != target:
            merged = components.get(source, {source}) | components.get(target, {target})
            components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, graphs.MAX_BROADCAST_BYTES])
def test_page_rank_matches_power_iteration_with_source_and_sink_nodes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, num_nodes = Random(5), 12
    weights = np.zeros((num_nodes, num_nodes))
    for source in range(num_nodes - 2):
        for target in {source + 1, source + 2, rng.randrange(1, num_nodes)} - {source}:
            weights[source, target] = rng.randint(1, 9)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(9):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in zip(*weights.nonzero())
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long"),
        iterations=9,
    )
    actual = ranks_df.orderBy("node").collect()
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-12)
    assert [(row.weight_in, row.weight_out) for row in actual] == list(
        zip(weights.sum(axis=0), weights.sum(axis=1))
    )
