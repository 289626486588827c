"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps rewire edges
toward smaller nodes while preserving connectivity, until each component is a star centred on its
smallest node. Long chains converge in few iterations, and the edge count never grows.

Each undirected edge is stored once, as a ``node`` and its smaller ``neighbour``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.skew import HotKeySplit
from routeloom.runtime import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its undirected ``component`` (smallest node) and ``component_size``."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    split = HotKeySplit.plan(labels, ["component"], [F.xxhash64("node")])
    return split.join(labels, sizes).select("node", "component", "component_size")


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its undirected ``component``."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    endpoints = edges.select(
        F.greatest("source", "target"), F.least("source", "target")
    )
    distinct_edges = truncate_lineage(endpoints.toDF("node", "neighbour").distinct())
    current_edges = distinct_edges.where(node != neighbour)
    edge_count = distinct_edges.count()
    while True:
        symmetric_edges = current_edges.union(_reverse_links(current_edges))
        minima = truncate_lineage(_neighbourhood_minimum(symmetric_edges))
        # Converged once every component is a star, where only the centre can have degree > 1.
        if minima.where((F.col("smallest") < node) & (F.col("degree") > 1)).isEmpty():
            break
        current_edges = _small_star(
            _large_star(current_edges, minima, edge_count), edge_count
        )

    # Add back nodes whose only edge is a self-loop, since the iterations exclude them.
    self_loops = distinct_edges.where(node == neighbour)
    labels = _neighbourhood_minimum(
        minima.drop("degree").toDF("node", "neighbour").union(self_loops)
    )
    return truncate_lineage(labels.select(node, F.col("smallest").alias("component")))


def _large_star(edges: DataFrame, minima: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    rewired = _join_on_node(_reverse_links(edges), minima, edge_count).select(
        "neighbour", "smallest"
    )
    return truncate_lineage(rewired.toDF("node", "neighbour"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return truncate_lineage(
        _join_on_node(edges, _neighbourhood_minimum(edges), edge_count)
        .select(F.explode(F.array("node", "neighbour")), "smallest")
        .toDF("node", "neighbour")
        .where(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _reverse_links(edges: DataFrame) -> DataFrame:
    return edges.select("neighbour", "node").toDF("node", "neighbour")


def _neighbourhood_minimum(edges: DataFrame) -> DataFrame:
    """Return each node's neighbourhood minimum (including the node itself) and its degree."""
    smallest = F.least("node", F.min("neighbour"))
    return edges.groupBy("node").agg(
        smallest.alias("smallest"), F.count("*").alias("degree")
    )


def _join_on_node(edges: DataFrame, minima: DataFrame, edge_count: int) -> DataFrame:
    """Skew-join on ``node``, replanning the split because star centres gain edges at each step."""
    split = HotKeySplit.plan(
        edges, ["node"], [F.xxhash64("node", "neighbour")], edge_count
    )
    return split.join(edges, minima)
