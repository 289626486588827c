"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

The index holds one sorted array per random projection. A search centres a window on the query's
projected value in each array and widens all windows incrementally (virtual rehashing). A vector
gets one collision per window that contains it. Once its collision count reaches a threshold, it
becomes a candidate and is verified by exact inner product. See Huang et al., "Query-Aware
Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). An extra coordinate
reduces maximum inner product search to minimum distance search, as in Neyshabur and Srebro (2015).

Windows grow in whole pages. The vectors in any contiguous page range are the difference of two
precomputed bitsets, so collisions are counted 64 vectors at a time regardless of window width.

All vectors are indexed in shards of bounded size. Each query block is searched against every
shard, and the per-shard top-k results are merged.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, inf, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from routeloom.llm.vectors import (
    l2_normalize,
    inner_products,
    is_valid_vector,
    to_matrix,
)

# Window half-width in units of the search radius; roughly best at separating near and far vectors.
_HALF_WINDOW = 1.4
# Unit vectors are at most 2 apart. The final, infinite radius covers all remaining vectors.
_RADII = (0.25, 0.5, 1.0, sqrt(2), 2.0, inf)
_CALIBRATION_DIRECTIONS = 4096
_PAGES_PER_ARRAY = 256
_QUERY_BATCH_SIZE = 16
_BITSET_DTYPE = np.dtype("<u8")
_NEIGHBOURS_SCHEMA = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Configuration for collision-counting search.

    Attributes:
        projections: Number of random projections (sorted arrays) per shard.
        recall: Probability of finding a neighbour at the same distance as the last one returned.
            Closer neighbours are found with higher probability.
        shard_rows: Target number of vectors per index shard.
        block_rows: Target number of queries searched against a shard together.
        seed: Random seed for the projections.
    """

    projections: int = 64
    recall: float = 0.95
    shard_rows: int = 16_384
    block_rows: int = 1024
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, or all if fewer exist.

    Both DataFrames must have ``vec_id`` and ``embedding`` columns; other columns are ignored.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id``, and ``score``, the exact inner product in
        double precision. Ties are broken by ascending ``vec_id``.

    A query never matches its own id. Rows with a null id are dropped, as are vectors that are
    null, empty, all zeros, or contain a null or non-finite component. Vectors of different
    dimensions are not compared. Results are deduplicated by id, keeping the highest score.
    """
    valid_queries = _select_valid_vectors(queries)
    valid_vectors = _select_valid_vectors(vectors)
    num_blocks = max(ceil(valid_queries.count() / config.block_rows), 1)
    num_shards = max(ceil(valid_vectors.count() / config.shard_rows), 1)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(query_block) and len(shard):
            index = _ShardIndex.of(
                shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]), config
            )
            for offset in range(0, len(query_block), _QUERY_BATCH_SIZE):
                batch = query_block.slice(offset, _QUERY_BATCH_SIZE)
                results += index.search(
                    batch["vec_id"].to_pylist(), to_matrix(batch["embedding"]), k
                )
        return pa.Table.from_struct_array(pa.array(results, _NEIGHBOURS_SCHEMA))

    candidates = (
        _group_by_block_and_shard(
            valid_queries,
            _hash_partition_id(num_blocks),
            _explode_partition_ids(num_shards),
        )
        .cogroup(
            _group_by_block_and_shard(
                valid_vectors,
                _explode_partition_ids(num_blocks),
                _hash_partition_id(num_shards),
            )
        )
        .applyInArrow(
            search_shard, "query_id long, vec_id array<long>, score array<double>"
        )
        .repartition("query_id")
        .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid_vector()).distinct()


def _group_by_block_and_shard(
    df: DataFrame, block: Column, shard: Column
) -> GroupedData:
    keys = {"length": F.size("embedding"), "block": block, "shard": shard}
    return df.select("*", *(key.alias(name) for name, key in keys.items())).groupBy(
        *keys
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


@dataclass(frozen=True)
class _ShardIndex:
    """LSH index over one shard of vectors, sorted along each projection.

    Attributes:
        ids: The id of each vector.
        vectors: The original, unnormalized vectors.
        longest: The maximum L2 norm of the vectors.
        axes: The projection matrix, with one column per projection.
        origins: Per-projection offsets that keep the value ranges disjoint, so that a single
            binary search covers all arrays.
        fences: The lower bound of each page, including its offset, concatenated across arrays.
        before: For each page, the prefix XOR of the bitsets of all preceding pages.
        threshold: The collision count that a vector within the radius reaches at the target recall.
    """

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    axes: np.ndarray
    origins: np.ndarray
    fences: np.ndarray
    before: np.ndarray
    threshold: int

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearchConfig
    ) -> Self:
        norms = np.einsum("ij,ij->i", vectors, l2_normalize(vectors))
        max_norm = norms.max()
        augmented = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )

        # Orthogonal projections discriminate distances better than independent ones.
        rng = np.random.default_rng(config.seed)
        dim = augmented.shape[1]
        shape = (ceil(config.projections / dim), dim, min(dim, config.projections))
        axes = np.hstack(np.linalg.qr(rng.normal(size=shape)).Q)[
            :, : config.projections
        ]
        axes = axes * sqrt(dim)
        sample_directions = l2_normalize(
            rng.normal(size=(_CALIBRATION_DIRECTIONS, dim))
        )
        collisions = (np.abs(sample_directions @ axes) <= _HALF_WINDOW).sum(axis=1)
        threshold = int(np.quantile(collisions, 1 - config.recall))

        offsets = 10 * sqrt(dim) * np.arange(config.projections)
        page_bounds, prefix_bitsets = _build_pages(
            axes.T @ augmented.T + offsets[:, None]
        )
        # Start each array's first page below all its windows but above the previous array's.
        page_bounds[:, 0] = offsets - 5 * sqrt(dim)
        return cls(
            ids,
            vectors,
            max_norm,
            axes,
            offsets,
            page_bounds.ravel(),
            prefix_bitsets,
            threshold,
        )

    def search(
        self, query_ids: list[int], queries: np.ndarray, k: int
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return each query's id with its top ``k`` neighbour ids and their scores.

        A query's windows expand until its ``k``-th best match lies within the search radius.
        """
        directions = l2_normalize(queries)
        norms = np.einsum("ij,ij->i", queries, directions)
        centres = directions @ self.axes[:-1] + self.origins
        results = [(query_id, self.ids[:0], np.zeros(0)) for query_id in query_ids]
        verified = np.zeros((len(queries), self.before.shape[1]), _BITSET_DTYPE)
        active = np.arange(len(queries))
        kth_distances = np.full(len(queries), inf)
        for radius in _RADII:
            candidates = self._frequent(
                centres[active], np.minimum(kth_distances[active], radius)
            )
            new_candidates = candidates & ~verified[active]
            verified[active] |= new_candidates
            has_new = new_candidates.any(axis=1)
            for query_idx, bitset in zip(
                active[has_new], new_candidates[has_new], strict=True
            ):
                query_id, ids, scores = results[query_idx]
                rows = _bitset_to_indices(bitset, len(self.ids))
                rows = rows[self.ids[rows] != query_id]
                exact_scores = inner_products(
                    self.vectors.take(rows, axis=0), queries[query_idx]
                )
                ids, scores = _top_k(
                    np.append(ids, self.ids[rows]), np.append(scores, exact_scores), k
                )
                results[query_idx] = query_id, ids, scores
                if len(ids) == k:
                    cosine = scores[-1] / self.longest / norms[query_idx]
                    kth_distances[query_idx] = sqrt(max(2 - 2 * cosine, 0))
            if not len(active := np.flatnonzero(kth_distances > radius)):
                break
        return results

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return one bitset per query of vectors whose collision count reaches the threshold."""
        half_widths = np.minimum(_HALF_WINDOW * radii, 3 * sqrt(len(self.axes)))
        starts, stops = self.fences.searchsorted(
            [centres.T - half_widths, centres.T + half_widths]
        )
        windows = self.before.take(stops, axis=0)
        windows ^= self.before.take(starts - 1, axis=0)
        return _threshold_bitsets(windows, self.threshold)


def _build_pages(projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row and split it into pages; return the page lower bounds and prefix bitsets."""
    num_arrays, num_vectors = projected.shape
    rows = projected.argsort()
    page_rows = ceil(num_vectors / _PAGES_PER_ARRAY)
    num_words = ceil(num_vectors / 64)
    page_bounds = np.take_along_axis(projected, rows[:, ::page_rows], axis=1)
    page_ids = (
        page_bounds.shape[1] * np.arange(num_arrays)[:, None]
        + np.arange(num_vectors) // page_rows
    )
    prefix_bitsets = np.zeros((page_bounds.size + 1, num_words), _BITSET_DTYPE)
    word_indices = (page_ids + 1) * num_words + (rows >> 6)
    bitmasks = 1 << (rows & 63).astype(_BITSET_DTYPE)
    np.add.at(prefix_bitsets.ravel(), word_indices.ravel(), bitmasks.ravel())
    for previous, current in pairwise(prefix_bitsets):
        current ^= previous
    return page_bounds, prefix_bitsets


def _threshold_bitsets(bitsets: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of the bitsets along the first axis.

    Counts are bit-sliced (one bitset per binary digit) and reduced by repeatedly adding one half
    to the other until a single count remains.
    """
    digits = [bitsets]
    while (count := len(digits[0])) > 1:
        if count % 2:
            digits = [
                np.concatenate([digit, np.zeros_like(digit[:1])]) for digit in digits
            ]
        (left, right), *higher_digits = (
            digit.reshape(2, -1, *bitsets.shape[1:]) for digit in digits
        )
        digits, carry = [left ^ right], left & right
        for left, right in higher_digits:
            partial_sum = left ^ right
            digits.append(partial_sum ^ carry)
            carry = left & right | partial_sum & carry
        digits.append(carry)
    meets_threshold = ~np.zeros_like(bitsets[0])
    for bit, (digit,) in enumerate(digits):
        meets_threshold = (
            meets_threshold & digit if threshold >> bit & 1 else meets_threshold | digit
        )
    return meets_threshold


def _bitset_to_indices(bitset: np.ndarray, count: int) -> np.ndarray:
    flags = np.unpackbits(bitset.view(np.uint8), count=count, bitorder="little")
    return np.flatnonzero(flags.view(bool))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, ordered by score descending, then id."""
    pool_size = k
    while True:
        cutoff = (
            np.partition(scores, -pool_size)[-pool_size]
            if pool_size < len(scores)
            else -inf
        )
        top_indices = np.flatnonzero(scores >= cutoff)
        top_indices = top_indices[np.lexsort((ids[top_indices], -scores[top_indices]))]
        top_indices = top_indices[
            np.sort(np.unique(ids[top_indices], return_index=True)[1])
        ][:k]
        if len(top_indices) == k or pool_size >= len(scores):
            return ids[top_indices], scores[top_indices]
        pool_size *= 4
