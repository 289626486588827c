"""Count hashed n-grams across the corpus and join the totals back to their source texts.

There are about as many distinct n-grams as words, so the counts are too large to broadcast and too
expensive to join at one row per occurrence. Texts are instead grouped into blocks. Each block
pre-aggregates its keys and emits one compressed row per key range. Spark groups these rows by
range, the counts are summed, and each block receives the totals for its own keys only.

With more than ``fan_out`` blocks, the counts are summed by multi-level tree aggregation.
Regardless of corpus size or key skew, each row therefore holds many keys and each group holds
about as many keys as one block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from routeloom.llm.arrays import lengths_to_offsets, factorize_hashes, run_bounds
from routeloom.llm.memory import release_freed_memory, with_memory_release
from routeloom.llm.scratch import ScratchDirectory
from routeloom.llm.texts import rebatch_by_bytes

# Distinct 64-bit hashes in ascending order, and their counts.
Counts = tuple[np.ndarray, np.ndarray]

_ROUTING_SCHEMA = "family long, sender_range long, sender long, key_range long"
_REQUESTS_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, counts binary"
_REPLIES_SCHEMA = (
    f"{_ROUTING_SCHEMA}, totals binary, counted_keys long, occurrences long"
)
_BLOCKS_PER_FILE = 16


@dataclass(frozen=True)
class BlockConfig:
    """Partitioning settings. They do not affect results.

    Attributes:
        block_bytes: Target bytes of text per block. A task needs about 25 times as much memory.
        fan_out: Approximate maximum number of senders aggregated in one group.
    """

    block_bytes: int = 8 * 2**20
    fan_out: int = 512


@dataclass(frozen=True)
class DistributedCounter:
    """Serialized row blocks and the corpus-wide totals for each block's keys."""

    blocks: DataFrame
    replies: DataFrame

    @classmethod
    def take(
        cls,
        df: DataFrame,
        count_keys: Callable[[pa.RecordBatch], Sequence[Counts]],
        scratch: ScratchDirectory,
        config: BlockConfig,
    ) -> Self:
        """Apply ``count_keys`` to each block of ``df`` and sum the counts across blocks.

        ``df`` must have a ``text`` column. ``count_keys`` returns one entry per key family;
        families are numbered from 0.
        """
        blocks = scratch.table(
            _serialize_blocks(df, config), maxRecordsPerFile=_BLOCKS_PER_FILE
        )
        num_senders, text_bytes = blocks.agg(F.count("*"), F.sum("text_bytes")).first()
        num_ranges = min(
            max(ceil((text_bytes or 0) / config.block_bytes), 1), config.fan_out
        )

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sender, payload in zip(batch["sender"], batch["rows"], strict=True):
                    for family, counts in enumerate(
                        count_keys(_deserialize_block(payload))
                    ):
                        yield from _build_requests(
                            family, 0, sender.as_py(), counts, num_ranges
                        ).to_batches()

        requests = blocks.mapInArrow(
            with_memory_release(emit_requests), _REQUESTS_SCHEMA
        )
        return cls(
            blocks,
            scratch.table(
                _resolve_requests(requests, num_senders, num_ranges, config.fan_out)
            ),
        )

    def size_of(self, family: int) -> tuple[int, int]:
        """Return the number of keys in a family with a positive total, and the sum of totals."""
        sums = (
            F.coalesce(F.sum(name), F.lit(0))
            for name in ("counted_keys", "occurrences")
        )
        return tuple(self.replies.where(F.col("family") == family).agg(*sums).first())

    def map_blocks(
        self, func: Callable[[pa.RecordBatch, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its totals, in the order the keys were counted."""

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            result = func(
                _deserialize_block(block["rows"][0]), _extract_totals(replies)
            )
            release_freed_memory()
            return result

        cogrouped = self.blocks.groupBy("sender").cogroup(
            self.replies.groupBy("sender")
        )
        return cogrouped.applyInArrow(process_block, schema)


def _serialize_blocks(df: DataFrame, config: BlockConfig) -> DataFrame:
    """Serialize each block into a single row so that it is never split across partitions."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ipc_options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block in rebatch_by_bytes(batches, config.block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=ipc_options) as writer:
                writer.write(block)
            size = block["text"].nbytes
            yield pa.record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "text_bytes": [size]}
            )

    blocks = df.mapInArrow(
        with_memory_release(serialize), "rows binary, text_bytes long"
    )
    return blocks.withColumn("sender", F.monotonically_increasing_id())


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _resolve_requests(
    requests: DataFrame, num_senders: int, num_ranges: int, fan_out: int
) -> DataFrame:
    """Return totals for each request, pre-aggregating in relays if senders exceed ``fan_out``."""
    if num_senders <= fan_out:
        return requests.groupBy("family", "key_range").applyInArrow(
            _reply_from_sums, _REPLIES_SCHEMA
        )
    num_relays = ceil(num_senders / fan_out)
    num_subranges = num_ranges * min(num_relays, fan_out)

    def merge_requests(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _build_requests(
            *(part.as_py() for part in key),
            _sum_request_counts(group)[0],
            num_subranges,
        )

    def group_by_relay() -> GroupedData:
        routed_requests = requests.withColumn(
            "relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays))
        )
        return routed_requests.groupBy("family", "key_range", "relay")

    parent_replies = _resolve_requests(
        group_by_relay().applyInArrow(merge_requests, _REQUESTS_SCHEMA),
        num_relays,
        num_subranges,
        fan_out,
    )
    cogrouped = group_by_relay().cogroup(
        parent_replies.groupBy("family", "sender_range", "sender")
    )
    return cogrouped.applyInArrow(_relay_replies, _REPLIES_SCHEMA)


def _build_requests(
    family: int, sender_range: int, sender: int, key_counts: Counts, num_ranges: int
) -> pa.Table:
    keys, counts = key_counts
    key_ranges = ((keys >> 32) * num_ranges >> 32).astype(np.int64)
    bounds = run_bounds(key_ranges)
    parts = [slice(*ends) for ends in pairwise(bounds)]
    key_deltas = (np.diff(keys[part], prepend=np.uint64(0)) for part in parts)
    return pa.table(
        {
            "family": np.full(len(parts), family),
            "sender_range": np.full(len(parts), sender_range),
            "sender": np.full(len(parts), sender),
            "key_range": key_ranges[bounds[:-1]],
            "keys": _compress_arrays(key_deltas),
            "counts": _compress_arrays(counts[part] for part in parts),
        }
    )


def _sum_request_counts(requests: pa.Table) -> tuple[Counts, list[np.ndarray]]:
    """Return the counts summed by key, and each request's key indices into that result."""
    requested_keys = [
        np.cumsum(deltas) for deltas in _decompress_arrays(requests["keys"])
    ]
    split_offsets = lengths_to_offsets([len(part) for part in requested_keys])[1:-1]
    requested_keys = np.concatenate(requested_keys)
    keys, key_indices = factorize_hashes(requested_keys)
    sums = np.bincount(
        key_indices, np.concatenate(_decompress_arrays(requests["counts"]))
    ).astype(np.int64)
    return (keys, sums), np.split(key_indices, split_offsets)


def _reply_from_sums(requests: pa.Table) -> pa.Table:
    (_, totals), key_indices = _sum_request_counts(requests)
    return _build_replies(
        requests, totals, key_indices, np.count_nonzero(totals), totals.sum()
    )


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    stats = (pc.sum(replies[name]).as_py() for name in ("counted_keys", "occurrences"))
    return _build_replies(
        requests, _extract_totals(replies), _sum_request_counts(requests)[1], *stats
    )


def _build_replies(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    num_keys: int,
    occurrences: int,
) -> pa.Table:
    """Build one reply per request, attaching the group's stats only to the lowest sender id."""
    release_freed_memory()
    is_first = np.arange(len(requests)) == requests["sender"].to_numpy().argmin()
    return (
        requests.select(["family", "sender_range", "sender", "key_range"])
        .append_column(
            "totals", _compress_arrays(totals[indices] for indices in key_indices)
        )
        .append_column("counted_keys", pa.array(is_first * num_keys))
        .append_column("occurrences", pa.array(is_first * occurrences))
    )


def _extract_totals(replies: pa.Table) -> np.ndarray:
    if not len(replies):
        return np.zeros(0, np.int64)
    sorted_replies = replies.sort_by(
        [("family", "ascending"), ("key_range", "ascending")]
    )
    return np.concatenate(_decompress_arrays(sorted_replies["totals"])).view(np.int64)


def _compress_arrays(arrays: Iterable[np.ndarray]) -> pa.BinaryArray:
    """Compress 64-bit integers one byte plane at a time so that leading zeros compress away."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_array(values: np.ndarray) -> bytes:
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        return b"".join(compress(plane.tobytes()) for plane in planes)

    return pa.array(map(compress_array, arrays), pa.binary())


def _decompress_arrays(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()

    def decompress_array(frames: bytes) -> np.ndarray:
        planes = decompressor.decompressobj(read_across_frames=True).decompress(frames)
        return (
            np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1)
            .view("<u8")
            .ravel()
        )

    return [decompress_array(frames) for frames in compressed.to_pylist()]
