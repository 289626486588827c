"""Exact similarity self-join of texts, using the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, so exact duplicates cost no more than a single text.
2. Shingle frequencies are counted over the corpus to find which shingles occur in more than one
   text, and which are rare.
3. :mod:`~routeloom.llm.partenum` generates signatures for each set. Only sets that share a
   signature are candidates; their exact overlap is verified in :mod:`~routeloom.llm.tiles`.
4. The first pass compares within chunks, which links most of any large group at linear cost. The
   second pass compares across chunks wherever unlinked sets still share a signature.

A pair is skipped only if it is already connected, so the connected components match those of an
all-pairs comparison. Shingles are identified by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm import tiles
from routeloom.llm.arrays import (
    lengths_to_offsets,
    factorize_hashes,
    extend_hashes,
    lengths_to_segment_ids,
    positions_in_segments,
    is_run_start,
)
from routeloom.llm.memory import release_freed_memory
from routeloom.llm.partenum import PartEnum
from routeloom.llm.scratch import ScratchDirectory, stored
from routeloom.llm.tally import BlockConfig, Counts, DistributedCounter
from routeloom.llm.texts import (
    EncodedWords,
    select_id_and_text,
    split_text_batches,
    text_or_empty,
)
from routeloom.llm.tiles import UnionFind, iter_tile_candidates
from routeloom.operators.skew import join_skewed

_SHINGLE_SETS_SCHEMA = (
    "fingerprint binary, first_id long, size long, shared array<long>, keys array<long>"
)
# Fixed weight added to each set's shingle count, to limit the number of tiny sets in a chunk.
_SET_OVERHEAD_WEIGHT = 128
_INITIAL_COMPARISONS = 4


def group_similar_texts(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    blocking: BlockConfig = BlockConfig(),
    chunk_shingles: int = 2**19,
) -> DataFrame:
    """Group the rows whose texts are linked by a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set holds its
    distinct n-grams of ``shingle_size`` words; a text with fewer words forms a single shingle.
    ``blocking`` and ``chunk_shingles`` limit memory per task and do not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles`` (the size of its shingle set) and
        ``component_id`` (the smallest id in its connected component).

    A text that is null or has no words has an empty set and matches nothing. Each row is matched
    on its own text, even if its id is duplicated. Rows with a null id are matched like any other.
    Other columns are ignored.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_size, threshold, blocking, chunk_shingles
    )
    fingerprints = docs.select(F.col("doc_id").cast("long"), _fingerprint())
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return join_skewed(
        fingerprints, clusters, ["fingerprint"], "inner", told_apart_by="doc_id"
    ).select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_similar_texts(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    blocking: BlockConfig = BlockConfig(),
    chunk_shingles: int = 2**19,
) -> DataFrame:
    """Deduplicate to one row per :func:`group_similar_texts` group, preserving all columns.

    The row with the smallest id is kept, with ties broken arbitrarily. Rows without words are
    singleton groups, so one is kept per distinct id and text.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_size, threshold, blocking, chunk_shingles
    )
    representatives = clusters.where("leads").select(
        F.struct("fingerprint", F.col("component_id").alias("id")).alias("key"), "leads"
    )
    # Include the id in the join key to avoid skew: duplicates of one text spread across all tasks.
    join_key = F.struct(_fingerprint(), F.col("doc_id").cast("long").alias("id"))
    is_blank = ~text_or_empty().rlike(r"[^ \t-\r]")
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), join_key.alias("key"), is_blank.alias("stays")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representatives, "key", "left")
        .where(F.col("leads") | F.col("stays"))
        .select("doc.*")
    )


def _fingerprint() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("fingerprint")


def _cluster_distinct_texts(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    blocking: BlockConfig,
    chunk_shingles: int,
) -> DataFrame:
    """Return ``fingerprint``, ``n_shingles``, ``component_id`` and ``leads`` per distinct text."""
    scheme = PartEnum(Fraction(threshold).limit_denominator())
    texts = select_id_and_text(docs).groupBy("text").agg(tiles.min_id("doc_id"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        sets = _build_set_signatures(
            texts.select("*", _fingerprint()), shingle_size, scheme, blocking, scratch
        )
        groups = _groups(
            sets.where(F.size("keys") > 0), scheme, chunk_shingles, scratch
        )
        group = F.coalesce("group", tiles.singleton_group())
        return stored(
            sets.join(groups, "node", "left").select(
                "fingerprint",
                F.col("size").alias("n_shingles"),
                tiles.get_group_id(group).alias("component_id"),
                (group["node"] == F.col("node")).alias("leads"),
            )
        )


def _build_set_signatures(
    texts: DataFrame,
    shingle_size: int,
    scheme: PartEnum,
    blocking: BlockConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute each set's ``size`` and, if it can match, ``shared`` shingles and signature ``keys``."""

    def count_shingles(block: pa.RecordBatch) -> list[Counts]:
        shingles, shingle_ids, _ = _build_shingle_sets(block["text"], shingle_size)
        return [(shingles, np.bincount(shingle_ids, minlength=len(shingles)))]

    def compute_signatures(block: pa.RecordBatch, frequencies: np.ndarray) -> pa.Table:
        shingles, shingle_ids, sizes = _build_shingle_sets(block["text"], shingle_size)
        is_shared = (frequencies > 1)[shingle_ids]
        offsets = lengths_to_offsets(sizes)
        shared_counts = np.diff(lengths_to_offsets(is_shared)[offsets])
        shared = [[]] * len(block)
        keys = [[]] * len(block)
        for row in np.flatnonzero(
            (sizes > 0) & scheme.is_similar(shared_counts, sizes, shared_counts)
        ):
            span = slice(offsets[row], offsets[row + 1])
            shared_ids = shingle_ids[span][is_shared[span]]
            signatures = scheme.signatures(
                shingles[shared_ids], frequencies[shared_ids], int(sizes[row])
            )
            shared[row], keys[row] = shingles[shared_ids].view(
                np.int64
            ), signatures.view(np.int64)
        list_columns = [
            pa.array(values, pa.list_(pa.int64())) for values in (shared, keys)
        ]
        columns = [block["fingerprint"], block["first_id"], sizes, *list_columns]
        return pa.table(columns, ["fingerprint", "first_id", "size", "shared", "keys"])

    with ScratchDirectory(texts.sparkSession) as counter_scratch:
        sets = DistributedCounter.take(
            texts, count_shingles, counter_scratch, blocking
        ).map_blocks(compute_signatures, _SHINGLE_SETS_SCHEMA)
        return scratch.table(sets.withColumn("node", F.monotonically_increasing_id()))


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, each text's indices into them (flattened), and the set sizes."""
    hashes, sizes = zip(
        *(
            _distinct_shingles_per_text(batch, shingle_size)
            for batch in split_text_batches(texts)
        ),
        strict=True,
    )
    hashes = np.concatenate(hashes)
    release_freed_memory()
    return *factorize_hashes(hashes), np.concatenate(sizes)


def _distinct_shingles_per_text(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes (flattened), and the count per text."""
    words = EncodedWords.between_spaces(pc.ascii_lower(texts))
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    # Zero-pad the end of each text so that a short text still yields one full shingle.
    pad_positions = np.repeat(lengths_to_offsets(words.lengths)[1:], shingle_size - 1)
    tokens = np.insert(words.hashes(), pad_positions, 0)
    hashes = np.zeros(len(tokens) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = extend_hashes(hashes, tokens[offset : offset + len(hashes)])
    starts = np.repeat(
        lengths_to_offsets(words.lengths + shingle_size - 1)[:-1], counts
    ) + positions_in_segments(counts)
    shingles, shingle_ids = factorize_hashes(hashes[starts])
    packed_pairs = np.sort(
        lengths_to_segment_ids(counts).astype(np.int64) << 32 | shingle_ids
    )
    packed_pairs = packed_pairs[is_run_start(packed_pairs)]
    sizes = np.bincount(packed_pairs >> 32, minlength=len(texts))
    return shingles[packed_pairs & (2**32 - 1)], sizes


def _groups(
    sets: DataFrame, scheme: PartEnum, chunk_shingles: int, scratch: ScratchDirectory
) -> DataFrame:
    """Compute the connected component (``group``) of each ``node``."""
    sets = sets.select(
        "node", "size", "shared", "keys", tiles.singleton_group().alias("group")
    )
    # Similar sets tend to share their first or last shingle. Assigning chunks by both makes the
    # chunks of a large group overlap, so that the first pass links across them.
    chunk_keys = F.array(
        F.try_element_at("shared", F.lit(1)), F.try_element_at("shared", F.lit(-1))
    )
    weight = (F.size("shared") + _SET_OVERHEAD_WEIGHT).alias("weight")
    placements = sets.select(
        "node", weight, F.posexplode(chunk_keys).alias("placement", "home")
    )
    chunks = scratch.table(
        tiles.assign_chunks(scratch.table(placements), chunk_shingles)
    )

    within_chunks = chunks.select("node", "chunk", F.col("chunk").alias("tile"))
    edges = scratch.table(_compare_candidates(sets.join(within_chunks, "node"), scheme))
    primary_chunks = chunks.where(F.col("placement") == 0)
    nodes = sets.select("node", "group", "keys").join(primary_chunks, "node")
    nodes = scratch.table(_apply_group_merges(nodes, edges))

    tile_assignments = tiles.assign_tiles(nodes, scratch, within_chunks=False)
    across_chunks = nodes.join(sets.select("node", "size", "shared"), "node").join(
        tile_assignments, "node"
    )
    edges = scratch.table(_compare_candidates(across_chunks, scheme))
    return _apply_group_merges(nodes.select("node", "group"), edges)


def _apply_group_merges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    merged = tiles.merge_linked_groups(edges)
    joined = join_skewed(nodes, merged, ["group"], "left", told_apart_by="node")
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _compare_candidates(tiled_sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``source``/``target`` edges that connect all groups with similar sets in a tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy()
        lengths = pc.list_value_length(tile["shared"]).to_numpy()
        shingles, shingle_ids = factorize_hashes(
            pc.list_flatten(tile["shared"]).to_numpy().view("u8")
        )
        release_freed_memory()
        shingle_sets = np.split(shingle_ids, lengths_to_offsets(lengths)[1:-1])
        union_find = UnionFind(tile)
        in_current_set = np.zeros(len(shingles), bool)
        for row, candidates in iter_tile_candidates(tile):
            max_overlaps = np.minimum(lengths[candidates], lengths[row]).astype(
                np.int64
            )
            candidates = candidates[
                scheme.is_similar(max_overlaps, sizes[candidates], sizes[row])
            ]
            in_current_set[shingle_sets[row]], batch_size = True, _INITIAL_COMPARISONS
            # Start with a small batch, since one match lets us skip the rest of its component.
            while len(
                candidates := candidates[
                    union_find.roots[candidates] != union_find.roots[row]
                ]
            ):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    4 * batch_size,
                )
                hits = in_current_set[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in batch.tolist()]
                    )
                ]
                overlaps = np.add.reduceat(
                    hits, lengths_to_offsets(lengths[batch])[:-1], dtype=np.int64
                )
                union_find.link(
                    row, batch[scheme.is_similar(overlaps, sizes[batch], sizes[row])]
                )
            in_current_set[shingle_sets[row]] = False
        return pa.table(
            {"source": tile["group"], "target": union_find.new_groups()}
        ).drop_null()

    tile_rows = tiled_sets.select("tile", "chunk", "group", "size", "shared", "keys")
    return tile_rows.groupBy("tile").applyInArrow(
        compare_tile, f"source {tiles.GROUP_SCHEMA}, target {tiles.GROUP_SCHEMA}"
    )
