"""Single-source shortest paths for any cost that strictly increases along a path."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from routeloom.operators.skew import HotKeySplit
from routeloom.runtime import broadcast_limit, cached, truncate_lineage

_ROW_OVERHEAD_BYTES = 48


def cheapest_paths(
    edges: DataFrame, start: str, start_cost: Column, cost: Column
) -> DataFrame:
    """Return each ``node`` reachable from ``start``, its minimum ``cost`` and last edge (``via``).

    Each iteration expands only the frontier (the nodes whose cost just improved), until it is
    empty. The frontier is broadcast whenever its measured size allows, to avoid shuffling the
    edges. Ties in cost are broken by the smallest ``via``.

    Args:
        edges: String columns ``source``, ``target`` and ``via``, plus any that ``cost`` references.
        start: The node to start from.
        start_cost: The initial cost of the start node.
        cost: The cost at an edge's target, computed from the edge's columns and the source's
            ``cost`` column; null if the edge cannot be traversed. It must exceed the source cost
            and be monotonically non-decreasing in it.
    """
    spark = edges.sparkSession
    reached = spark.range(1, numPartitions=1).select(
        F.lit(start).alias("node"),
        start_cost.alias("cost"),
        F.lit(None).cast("string").alias("via"),
        F.lit(True).alias("improved"),
    )
    row_bytes = F.when(F.col("improved"), F.octet_length("node") + _ROW_OVERHEAD_BYTES)
    frontier_bytes = len(start.encode()) + _ROW_OVERHEAD_BYTES
    with cached(edges):
        split = HotKeySplit.plan(edges, ["source"], [F.xxhash64("target", "via")])
        while frontier_bytes:
            frontier = reached.where("improved").select(
                F.col("node").alias("source"), "cost"
            )
            if frontier_bytes <= broadcast_limit(spark):
                out_edges = edges.join(F.broadcast(frontier), "source")
            else:
                out_edges = split.join(edges, frontier)
            candidates = out_edges.select(
                F.col("target").alias("node"), cost.alias("cost"), "via"
            )
            metrics, reached = Observation(), _relax_costs(
                reached, candidates.dropna(subset="cost")
            )
            reached = truncate_lineage(
                reached.observe(metrics, F.sum(row_bytes).alias("bytes"))
            )
            frontier_bytes = metrics.get["bytes"]
    return reached.drop("improved")


def _relax_costs(reached: DataFrame, candidates: DataFrame) -> DataFrame:
    current = reached.select("node", "cost", "via", F.col("cost").alias("old_cost"))
    improved = ~F.col("best.cost").eqNullSafe(F.col("old_cost"))
    return (
        current.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min(F.struct("cost", "via")).alias("best"),
            F.min("old_cost").alias("old_cost"),
        )
        .select("node", "best.*", improved.alias("improved"))
    )
