"""Co-locate items that share a key for comparison, without materializing candidate pairs.

Items are partitioned into chunks of bounded weight, with likely matches in the same chunk. A tile
is a pair of chunks. An item is shuffled to a tile only if it shares a key with an item in the other
chunk, and only once for all its candidates there. Every pair therefore belongs to exactly one tile,
and task size stays bounded regardless of group size.

Each item has a unique numeric ``node`` id and a ``first_id``, the minimum id of its rows.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.scratch import ScratchDirectory
from routeloom.operators.graph import component_labels
from routeloom.operators.skew import HotKeySplit

# Labels a group of linked items by a representative item; the smallest label has the smallest id.
GROUP_SCHEMA = "struct<first_id:long,node:long>"

_NULL_ID_SENTINEL = 2**63 - 1


def min_id(id_col: str) -> Column:
    """Aggregate the minimum id as ``first_id``, or a sentinel that sorts last if all are null."""
    return F.coalesce(F.min(id_col), F.lit(_NULL_ID_SENTINEL)).alias("first_id")


def singleton_group() -> Column:
    """Return the label of a group containing only the current item."""
    return F.struct("first_id", "node")


def get_group_id(group: Column) -> Column:
    """Return the minimum id in a group, or null if all its ids are null."""
    return F.nullif(group["first_id"], F.lit(_NULL_ID_SENTINEL))


def merge_linked_groups(edges: DataFrame) -> DataFrame:
    """Map each ``group`` in ``source`` or ``target`` to its connected component, ``merged``."""
    return component_labels(edges).toDF("group", "merged")


def assign_chunks(nodes: DataFrame, capacity: int) -> DataFrame:
    """Add a ``chunk`` column to rows of ``node``, ``home`` and ``weight``.

    Items with the same ``home`` key share a chunk. If their total weight exceeds ``capacity``,
    they are salted across adjacent chunks.
    """
    num_nodes, total_weight = nodes.agg(F.count("*"), F.sum("weight")).first()
    num_chunks = max(ceil((total_weight or 0) / capacity), 1)
    salt_counts = nodes.groupBy("home").agg(
        F.ceil(F.sum("weight") / capacity).alias("pieces")
    )
    salt = F.pmod(F.xxhash64("home", "node"), F.coalesce("pieces", F.lit(1)))
    return (
        HotKeySplit.plan(nodes, ["home"], [F.xxhash64("node")], num_nodes)
        .join(nodes, salt_counts.where(F.col("pieces") > 1), "left")
        .withColumn(
            "chunk", (F.pmod(F.xxhash64("home"), F.lit(num_chunks)) + salt) % num_chunks
        )
        .drop("weight", "pieces")
    )


def plan_key_salting(node_keys: DataFrame) -> HotKeySplit:
    """Plan salted joins on ``key`` for a DataFrame with ``key`` and ``node`` columns."""
    return HotKeySplit.plan(node_keys, ["key"], [F.xxhash64("key", "node")])


def assign_tiles(
    nodes: DataFrame, scratch: ScratchDirectory, *, within_chunks: bool
) -> DataFrame:
    """Assign each ``node`` to every ``tile`` where it may match an item from another group.

    Items sharing a key are split into the key's dominant (most frequent) group and a minority of
    all other groups. Minority items must be compared with every item, but items in the dominant
    group need not be compared with each other, however large it is.

    Args:
        nodes: Each ``node`` with its ``keys``, ``chunk`` and current ``group``.
        scratch: Directory for intermediate tables.
        within_chunks: Whether items in the same chunk also still need to be compared.
    """
    group = F.col("group.node").alias("group")
    node_keys = nodes.select("node", "chunk", group, F.explode("keys").alias("key"))
    salting = plan_key_salting(node_keys)
    key_group_stats = node_keys.groupBy("key", "group").agg(
        F.count("*").alias("count"),
        F.min("chunk").alias("low"),
        F.max("chunk").alias("high"),
    )
    needs_comparison = (F.count("*") > 1) & (
        (F.min("low") != F.max("high")) | within_chunks
    )
    candidate_keys = (
        key_group_stats.groupBy("key")
        .agg(
            F.max_by("group", "count").alias("commonest"),
            needs_comparison.alias("is_open"),
        )
        .where("is_open")
    )
    candidates = scratch.table(salting.join(node_keys, scratch.table(candidate_keys)))
    minority_nodes = candidates.where(F.col("group") != F.col("commonest"))
    dominant_nodes = candidates.where(F.col("group") == F.col("commonest"))
    spans_two_chunks = F.shiftright("tile", 32) != F.col("tile") % 2**32
    return (
        _match_nodes_to_tiles(minority_nodes, candidates, salting)
        .union(_match_nodes_to_tiles(dominant_nodes, minority_nodes, salting))
        .where(spans_two_chunks | within_chunks)
        .distinct()
    )


def _match_nodes_to_tiles(
    probes: DataFrame, targets: DataFrame, salting: HotKeySplit
) -> DataFrame:
    """Return one row per probe ``node`` and ``tile`` in which a target shares one of its keys.

    Both inputs have ``key``, ``node`` and ``chunk``. Each key's target chunks are shuffled as
    bitmaps of 64 consecutive chunks, and exploded only after merging across all of a probe's keys.
    """
    chunk = F.col("chunk")
    base_chunk = F.col("first_host")
    bitmap = F.col("hosts")
    chunk_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (chunk % 64).cast("int")
    )
    target_bitmaps = targets.groupBy(
        "key", (chunk - chunk % 64).alias("first_host")
    ).agg(F.bit_or(chunk_bit).alias("hosts"))
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(bitmap, i) == 1
    )
    chunk_pair = chunk, base_chunk + F.col("place")
    return (
        salting.join(probes, target_bitmaps)
        .groupBy("node", chunk, base_chunk)
        .agg(F.bit_or(bitmap).alias("hosts"))
        .withColumn("place", F.explode(bit_positions))
        .select(
            "node",
            (F.shiftleft(F.least(*chunk_pair), 32) + F.greatest(*chunk_pair)).alias(
                "tile"
            ),
        )
    )


def iter_tile_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of earlier rows that share any of its ``keys``.

    Rows with no candidates are skipped. In a two-chunk tile, only rows from the other ``chunk``
    are candidates. Row sets are stored as integer bitmaps.
    """
    chunks = tile["chunk"].to_pylist()
    rows_by_chunk = dict.fromkeys(chunks, 0)
    rows_by_key = {}
    for row, (chunk, keys) in enumerate(
        zip(chunks, tile["keys"].to_numpy(), strict=True)
    ):
        candidates, row_bit = 0, 1 << row
        for key in keys.tolist():
            earlier_rows = rows_by_key.get(key, 0)
            candidates, rows_by_key[key] = (
                candidates | earlier_rows,
                earlier_rows | row_bit,
            )
        rows_by_chunk[chunk] |= row_bit
        if candidates := candidates & ~(
            rows_by_chunk[chunk] if len(rows_by_chunk) > 1 else row_bit
        ):
            bitmap_bytes = np.frombuffer(
                candidates.to_bytes(row // 8 + 1, "little"), np.uint8
            )
            yield row, np.flatnonzero(np.unpackbits(bitmap_bytes, bitorder="little"))


class UnionFind:
    """Disjoint sets of linked rows in a tile, initialized from each row's ``group``.

    Attributes:
        given: Each row's initial group, as an index into the tile's distinct groups.
        roots: The smallest group index that each row is currently linked to.
    """

    def __init__(self, tile: pa.Table) -> None:
        self._groups = tile["group"].combine_chunks()
        labels = np.column_stack([field.to_numpy() for field in self._groups.flatten()])
        _, self._firsts, self.given = np.unique(
            labels, axis=0, return_index=True, return_inverse=True
        )
        self.roots = self.given.copy()

    def link(self, row: int, other_rows: np.ndarray) -> None:
        """Merge the sets containing ``row`` and ``other_rows``."""
        min_root, *other_roots = sorted(
            {self.roots[row], *self.roots[other_rows].tolist()}
        )
        for root in other_roots:
            self.roots[self.roots == root] = min_root

    def new_groups(self) -> pa.StructArray:
        """Return the smallest group label now linked to each row, or null if it is unchanged."""
        root_rows = pa.array(self._firsts[self.roots], mask=self.roots == self.given)
        return self._groups.take(root_rows)
