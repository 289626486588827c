"""Near-duplicate embedding detection using lattice LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first. Two vectors are a candidate pair if they share a cell of
:class:`~routeloom.llm.lattice.LatticeHash`. Candidates are compared in :mod:`~routeloom.llm.tiles`,
which emit only a count and one link per vector, never the individual pairs.

Dense clusters of near duplicates need no pairwise comparisons. Vectors within half the threshold
angle of their cell's first vector form a *ball*, in which the triangle inequality guarantees that
every pair matches.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm import tiles
from routeloom.llm.arrays import extend_hashes
from routeloom.llm.lattice import LatticeHash
from routeloom.llm.scratch import ScratchDirectory, stored
from routeloom.llm.tiles import UnionFind, iter_tile_candidates
from routeloom.llm.vectors import (
    l2_normalize,
    inner_products,
    is_valid_vector,
    to_matrix,
)
from routeloom.operators.skew import join_skewed

_HASH_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    label_column: str | None = None,
    recall: float = 0.98,
    chunk_rows: int = 1024,
) -> DataFrame:
    """Link rows by ``embedding`` cosine similarity and group them into connected components.

    Args:
        vectors: Rows with ``vec_id`` and ``embedding``; other columns are ignored.
        min_cosine: Minimum cosine similarity for linking a pair, computed in double precision.
        label_column: If set, only rows with the same non-null value in this column are compared.
        recall: Probability of finding a pair exactly at ``min_cosine``, independent of table size.
            More similar pairs have higher recall, and identical vectors are always found.
        chunk_rows: Roughly half the number of vectors that a task compares at once.

    Returns:
        One row per input row, with ``vec_id``; ``n_links``, the number of other rows directly
        linked to it; ``component_id``, the smallest id in its connected component; and ``kept``,
        whether that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other and get the same
    result. A row with a null id is linked as usual but is never kept.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    input_df = vectors.select(
        F.col("vec_id").cast("long"), label.alias("label"), "embedding"
    )
    valid_df = input_df.where(F.col("label").isNotNull() & is_valid_vector())
    dedup_keys = input_df.columns[1:]
    max_rows_per_label = (
        valid_df.groupBy("label").count().agg(F.max("count")).first()[0]
    )
    lattice = LatticeHash.tuned(min_cosine, recall, max_rows_per_label or 0)

    with ScratchDirectory(vectors.sparkSession) as scratch:
        distinct_vectors = valid_df.groupBy(dedup_keys).agg(
            tiles.min_id("vec_id"), F.count("*").alias("copies")
        )
        nodes = scratch.table(_with_lsh_keys(distinct_vectors, lattice))
        chunked_nodes = scratch.table(
            _assign_initial_groups(
                _assign_nodes_to_chunks(nodes, chunk_rows, scratch), min_cosine
            )
        )
        tiled_nodes = chunked_nodes.join(
            tiles.assign_tiles(chunked_nodes, scratch, within_chunks=True), "node"
        )
        matches = scratch.table(_compare_candidates(tiled_nodes, min_cosine))
        link_summary = stored(_summarize_links(nodes, chunked_nodes, matches))
    component_id = F.coalesce("component_id", "vec_id")
    return join_skewed(
        input_df, link_summary, dedup_keys, "left", told_apart_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_lsh_keys(distinct_vectors: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Add a ``node`` id and LSH cell ``keys``, salted by label and vector dimension."""

    @F.arrow_udf("array<long>")
    def compute_lsh_keys(embeddings: pa.Array, salt_hashes: pa.Array) -> pa.Array:
        keys = np.empty((len(embeddings), lattice.tables * lattice.probes), np.uint64)
        salts = salt_hashes.to_numpy().view(np.uint64)
        for indices in _batch_by_dimension(embeddings):
            unit_vectors = l2_normalize(to_matrix(embeddings.take(indices)))
            keys[indices] = extend_hashes(
                lattice.cells(unit_vectors), salts[indices, None]
            )
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    salt = F.xxhash64("label", F.size("embedding"))
    return distinct_vectors.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "keys": compute_lsh_keys("embedding", salt),
        }
    )


def _batch_by_dimension(embeddings: pa.Array) -> Iterator[np.ndarray]:
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield from np.split(
            indices, range(_HASH_BATCH_SIZE, len(indices), _HASH_BATCH_SIZE)
        )


def _assign_nodes_to_chunks(
    nodes: DataFrame, chunk_rows: int, scratch: ScratchDirectory
) -> DataFrame:
    """Assign a ``chunk`` to each node that shares an LSH cell with another, dropping the rest.

    ``keys`` lists the node's shared cells, and ``home`` is the largest of them.
    """
    node_keys = nodes.select("node", F.explode("keys").alias("key"))
    shared_key_counts = node_keys.groupBy("key").count().where(F.col("count") > 1)
    candidate_nodes = (
        tiles.plan_key_salting(node_keys)
        .join(node_keys, shared_key_counts)
        .groupBy("node")
        .agg(
            F.max(F.struct("count", "key"))["key"].alias("home"),
            F.collect_list("key").alias("keys"),
            F.lit(1).alias("weight"),
        )
        .join(nodes.drop("keys"), "node")
    )
    return scratch.table(
        tiles.assign_chunks(scratch.table(candidate_nodes), chunk_rows)
    )


def _assign_initial_groups(chunked_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Add an initial ``group`` to each node.

    Nodes inside the ball around their ``home`` cell's first node share its group. All others get a
    singleton group.
    """
    node_struct = F.struct(tiles.singleton_group().alias("group"), "embedding")
    centres = chunked_nodes.groupBy("home").agg(F.min(node_struct).alias("centre"))
    half_angle_cosine = sqrt((1 + min_cosine) / 2)
    cosine = _cosine_similarity(F.col("embedding"), F.col("centre.embedding"))
    is_in_ball = cosine.between(
        half_angle_cosine + _ROUNDING_TOLERANCE, 1 + _ROUNDING_TOLERANCE
    )
    return (
        join_skewed(chunked_nodes, centres, ["home"], "inner", told_apart_by="node")
        .withColumn(
            "group",
            F.when(is_in_ball, F.col("centre.group")).otherwise(
                tiles.singleton_group()
            ),
        )
        .drop("centre", "home")
    )


def _cosine_similarity(u: Column, v: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: a.cast("double") * b.cast("double")
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    return F.try_divide(dot(u, v), F.sqrt(dot(u, u) * dot(v, v)))


def _compare_candidates(tiled_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the candidate pairs in each tile.

    Returns a row per tile for each ``node`` with matches outside its ball, containing the match
    count (``partners``) and an edge between groups.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = l2_normalize(to_matrix(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        labels = tile["label_hash"].to_numpy()
        union_find = UnionFind(tile)
        match_counts = np.zeros(len(tile), np.int64)
        for row, candidates in iter_tile_candidates(tile):
            cross_group = candidates[
                union_find.given[candidates] != union_find.given[row]
            ]
            cosines = inner_products(unit_vectors[cross_group], unit_vectors[row])
            matches = cross_group[
                (cosines >= min_cosine) & (labels[cross_group] == labels[row])
            ]
            if len(matches):
                match_counts[row] += copies[matches].sum()
                match_counts[matches] += copies[row]
                union_find.link(row, matches)
        edges = {"source": tile["group"], "target": union_find.new_groups()}
        return pa.table(
            {"node": tile["node"], "partners": match_counts, **edges}
        ).filter(match_counts > 0)

    tile_rows = tiled_nodes.select(
        *("tile", "chunk", "node", "group", "keys", "embedding", "copies"),
        F.size("embedding").alias("length"),
        F.xxhash64("label").alias("label_hash"),
    )
    schema = f"node long, partners long, source {tiles.GROUP_SCHEMA}, target {tiles.GROUP_SCHEMA}"
    return tile_rows.groupBy("tile", "length").applyInArrow(compare_tile, schema)


def _summarize_links(
    nodes: DataFrame, chunked_nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``label`` and ``embedding`` with a link."""
    ball_sizes = chunked_nodes.groupBy("group").agg(F.sum("copies").alias("ball_rows"))
    merged_groups = tiles.merge_linked_groups(
        matches.select("source", "target").dropna()
    )
    node_groups = chunked_nodes.select("node", "group")
    ball_sizes = join_skewed(
        node_groups,
        ball_sizes.join(merged_groups, "group", "left"),
        ["group"],
        "inner",
        told_apart_by="node",
    )
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = F.coalesce("ball_rows", "copies") - 1 + F.zeroifnull("partners")
    component_id = tiles.get_group_id(
        F.coalesce("merged", "group", tiles.singleton_group())
    )
    return (
        nodes.join(ball_sizes, "node", "left")
        .join(match_counts, "node", "left")
        .select(
            "label",
            "embedding",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
