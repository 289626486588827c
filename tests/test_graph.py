"""Tests comparing graph algorithms with brute-force results on difficult topologies."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom.operators import graph
from routeloom.plans.network.jobs import airport_hub_rank
from tests.support import make_df, collect_rows, settings, read_table_rows


def exact_page_rank(weights: Counter, damping: float) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def test_hub_ranks_are_within_tolerance_of_exact_solution(spark, data_dir):
    routes = read_table_rows(data_dir, "routes")
    legs = ((route["source_airport"], route["destination_airport"]) for route in routes)
    weights = Counter(leg for leg in legs if all(leg) and leg[0] != leg[1])
    ranks = collect_rows(airport_hub_rank(spark, data_dir))
    scores = {row["airport"]: row["score"] for row in ranks}
    assert scores == pytest.approx(exact_page_rank(weights, 0.85), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)
    departure_counts = Counter(source for source, _ in weights.elements())
    assert all(row["departures"] == departure_counts[row["airport"]] for row in ranks)


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_handles_hubs_cycles_chains_and_dangling_nodes(spark):
    weights = Counter({("hub", f"spoke {i}"): i + 1 for i in range(60)})
    weights.update(
        [("spoke 1", "hub"), ("spoke 2", "a"), *pairwise("abcdefgd"), *pairwise("xyx")]
    )
    edges = [
        {"source": s, "target": t, "weight": weight}
        for (s, t), weight in weights.items()
    ]
    edges_df = make_df(spark, edges, "source string, target string, weight bigint")
    scores = dict(
        graph.page_rank(edges_df, 0.8, 0.001).select("node", "score").collect()
    )
    assert scores == pytest.approx(exact_page_rank(weights, 0.8), rel=0.001)


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_handles_long_shuffled_chain_star_and_self_loop(spark):
    nodes = list(range(400))
    Random(4).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:397]
    pair = nodes[397:399]
    self_loop = nodes[399:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
        self_loop * 2,
    ]
    edges_df = make_df(
        spark, [{"source": s, "target": t} for s, t in edges], "source int, target int"
    )
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair, self_loop)
        for node in component
    ]
    assert sorted(graph.connected_components(edges_df).collect()) == sorted(expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cheapest_paths_with_and_without_broadcast_joins(spark, broadcast_limit):
    rng = Random(6)
    edges = [
        {
            "source": rng.choice(["0", str(rng.randrange(30)), str(rng.randrange(30))]),
            "target": str(rng.randrange(30)),
            "via": f"edge {i:03d}",
            "length": rng.randint(1, 9),
        }
        for i in range(120)
    ]
    expected = {"0": (0, None)}
    for edge in edges * 30:
        if edge["source"] in expected:
            candidate = (expected[edge["source"]][0] + edge["length"], edge["via"])
            expected[edge["target"]] = min(
                expected.get(edge["target"], candidate), candidate
            )
    edges_df = make_df(
        spark, edges, "source string, target string, via string, length int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        paths_df = graph.cheapest_paths(
            edges_df, "0", F.lit(0), F.col("cost") + F.col("length")
        )
    assert {node: (cost, via) for node, cost, via in paths_df.collect()} == expected
