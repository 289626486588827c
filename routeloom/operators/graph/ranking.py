"""Weighted PageRank with a guaranteed relative error bound.

Solves ``y = 1 + damping * inflow(y)`` and normalizes ``y`` to sum to 1, which is equivalent to
PageRank with dangling nodes distributing their score uniformly. In this form, if an iteration
changes no ``y`` by more than ``r``, every ``y`` is within relative error ``r`` of its fixed point.
This gives an exact stopping criterion.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.operators.skew import HotKeySplit
from routeloom.runtime import cached, truncate_lineage

_STEPS_PER_CYCLE = 5


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the ``out_weight`` and PageRank ``score`` of each ``node``.

    Args:
        edges: ``source``, ``target`` and a positive ``weight``, with no self-loops.
        damping: The fraction of a node's score that is propagated along its edges.
        tolerance: The maximum relative error of a score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    # Normalizing the scores to sum to 1 can double the relative error.
    threshold = tolerance / (2 + tolerance)
    with cached(edges):
        nodes = truncate_lineage(_out_weights(edges))
        split = HotKeySplit.plan(edges, ["source"], [F.xxhash64("target")])
        with cached(_build_transitions(edges, nodes, damping, split)) as transitions:
            ranks = nodes.select("source", F.lit(1 / (1 - damping)).alias("y0"))
            residual = np.inf if transitions.count() else 0.0
            while residual > threshold:
                ranks, residual = _extrapolate(
                    _run_power_iterations(transitions, ranks, split)
                )
    score = F.col("y0") / ranks.agg(F.sum("y0")).first()[0]
    ranked = nodes.join(ranks, "source").select("source", "out_weight", score)
    return ranked.toDF("node", "out_weight", "score")


def _out_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("source", "weight").union(edges.select("target", F.lit(0)))
    return endpoints.groupBy("source").agg(F.sum("weight").alias("out_weight"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, split: HotKeySplit
) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    A zero-weight self-loop on each node preserves it and its previous iterates in every iteration.
    """
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    self_loops = nodes.select("source", "source", F.lit(0.0))
    return split.join(edges, nodes).select("source", "target", share).union(self_loops)


def _run_power_iterations(
    transitions: DataFrame, ranks: DataFrame, split: HotKeySplit
) -> DataFrame:
    """Run one cycle of power iterations from ``y0``, adding columns ``y1``, ``y2`` and so on."""
    is_self_loop = F.col("source") == F.col("target")
    for step in range(_STEPS_PER_CYCLE):
        previous = (
            F.max(F.when(is_self_loop, F.col(y))).alias(y) for y in ranks.columns[1:]
        )
        next_iterate = (1 + F.sum(F.col("share") * F.col(f"y{step}"))).alias(
            f"y{step + 1}"
        )
        inflows = (
            split.join(transitions, ranks)
            .groupBy("target")
            .agg(*previous, next_iterate)
        )
        ranks = inflows.withColumnRenamed("target", "source")
    return truncate_lineage(ranks)


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return ``y0`` for the next cycle and the maximum residual of the step that produced it.

    Reduced-rank extrapolation combines the iterates so that their deltas cancel out, which saves
    about two thirds of the iterations. The combination is used only if its L1 residual is smaller
    than the last iterate's, so it never slows convergence.
    """
    rank_cols = [F.col(f"y{step + 1}") for step in range(_STEPS_PER_CYCLE)]
    deltas = [rank_col - F.col(f"y{step}") for step, rank_col in enumerate(rank_cols)]
    weights = _solve_extrapolation_weights(iterates, deltas)

    def weighted_sum(columns: list[Column]) -> Column:
        return sum(
            weight * column for weight, column in zip(weights, columns, strict=True)
        )

    extrapolated_delta = F.abs(weighted_sum(deltas))
    last_delta = F.abs(deltas[-1])
    stats = iterates.agg(
        F.sum(extrapolated_delta) < F.sum(last_delta),
        F.max(extrapolated_delta),
        F.max(last_delta),
    )
    use_extrapolation, extrapolated_residual, last_residual = stats.first()
    rank, residual = (
        (weighted_sum(rank_cols), extrapolated_residual)
        if use_extrapolation
        else (rank_cols[-1], last_residual)
    )
    return iterates.select("source", rank.alias("y0")), residual


def _solve_extrapolation_weights(
    iterates: DataFrame, deltas: list[Column]
) -> list[float]:
    """Solve for weights summing to 1 that minimize the L2 norm of the combined ``deltas``."""
    size = len(deltas)
    pairs = list(combinations_with_replacement(range(size), 2))
    products = iterates.agg(*(F.sum(deltas[i] * deltas[j]) for i, j in pairs)).first()
    gram = np.zeros((size, size))
    for (i, j), product in zip(pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product
    # Successive deltas can be collinear; a small ridge term keeps the matrix non-singular.
    ridge = 1e-13 * (gram.trace() or 1) * np.eye(size)
    weights = np.linalg.solve(gram + ridge, np.ones(size))
    return (weights / weights.sum()).tolist()
