"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments, and tokens that contribute to the loss.
Sequences are filled one at a time by greedily choosing the piece whose demand vector has the
largest dot product with the remaining capacity. See Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011).

Each task tokenizes and packs its own partition, one block of consecutive rows at a time. This
avoids a shuffle, bounds memory by the block size, and preserves source interleaving across blocks.
Packing depends on row order, so it is deterministic for rows read from files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import lengths_to_offsets
from routeloom.llm.byte_bpe import ByteBpe
from routeloom.llm.memory import release_freed_memory, with_memory_release
from routeloom.llm.shipping import broadcast
from routeloom.llm.texts import (
    rebatch_by_bytes,
    to_binary_array,
    to_utf8_buffers,
    text_or_empty,
)

# (example index, start offset within the example, token count)
Piece = tuple[int, int, int]

_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 2**33
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long,"
    " sequence_id long, offset long, token_ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    Attributes:
        tokens: Maximum sequence length.
        segments: Maximum number of pieces.
        loss_tokens: Maximum number of tokens that contribute to the loss (non-prompt tokens).
        padding: Padding tolerance. If a larger gap remains and no piece fits, one is split to fill
            it. With ``None``, an example is split only if it cannot fit in an empty sequence.
    """

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    padding: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.padding or 0) < 0
        ):
            raise ValueError(f"limits must be positive: {self}")


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize each row and assign every token to exactly one piece of one sequence.

    An example consists of the prompt tokens (if ``prompt_column`` is set), the ``text`` tokens,
    and ``end_id``, in that order. ``tokenizer_path`` is a byte-level BPE tokenizer's JSON file.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset within the example; ``length``;
        ``loss_tokens``, the number of trailing tokens that contribute to the loss; ``doc_tokens``,
        the example's length; ``sequence_id``, unique but not consecutive; ``offset`` within that
        sequence; and ``token_ids``, encoded as little-endian uint32.

    A null or empty text produces only ``end_id``, and a long text is split into as many pieces as
    needed. Rows are not deduplicated. Ties between pieces are broken by row order. Null ids are
    passed through, and other columns are ignored.
    """
    get_tokenizer_json = broadcast(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8")
    )
    prompt = (
        F.make_valid_utf8(text_or_empty(prompt_column)) if prompt_column else F.lit("")
    )
    examples = docs.select(
        F.col("doc_id").cast("long"),
        F.concat(prompt, F.make_valid_utf8(text_or_empty())).alias("text"),
        F.octet_length(prompt).alias("prompt_bytes"),
        F.spark_partition_id().alias("partition"),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, num_sequences = None, 0
        for block in rebatch_by_bytes(batches, block_bytes, row_bytes=512):
            tokenizer = tokenizer or ByteBpe.of(get_tokenizer_json())
            token_ids, lengths, prompt_lengths = _tokenize_block(
                block, tokenizer, end_id
            )
            sequences = list(fill_sequences(lengths, prompt_lengths, limits))
            first_sequence_id = (
                block["partition"][0].as_py() * _SEQUENCES_PER_PARTITION + num_sequences
            )
            yield _build_pieces_batch(
                sequences,
                first_sequence_id,
                block["doc_id"],
                token_ids,
                lengths,
                prompt_lengths,
            )
            num_sequences += len(sequences)
            del block, token_ids, sequences

    return examples.mapInArrow(with_memory_release(pack_partition), _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Concatenate ``token_ids`` by ``sequence_id``, with per-piece ``lengths`` and ``loss_tokens``.

    Each sequence is padded to ``length`` unless its unpadded length is a power of two.
    """
    piece = F.struct("offset", "length", "loss_tokens", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("filled"),
    )
    pad_length = (
        F.when(F.bit_count("filled") > 1, length - F.col("filled"))
        .otherwise(0)
        .cast("int")
    )
    padding = F.array_repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little")), pad_length)
    parts = F.concat("pieces.token_ids", padding)
    return sequences.select(
        "sequence_id",
        F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part)).alias(
            "token_ids"
        ),
        F.col("pieces.length").alias("lengths"),
        F.col("pieces.loss_tokens").alias("loss_tokens"),
    )


def fill_sequences(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence.

    The first ``prompt_lengths`` tokens of each example are excluded from the loss.
    """
    # Unpacked token counts per example. A fully packed one gets infinite length so it never fits.
    tokens = lengths.astype(float)
    loss_tokens = (lengths - prompt_lengths).astype(float)

    def take_piece(
        example_idx: int, token_capacity: int, loss_capacity: int
    ) -> tuple[Piece, int]:
        """Consume as much of an example as fits; return the piece and its loss token count."""
        remaining = int(tokens[example_idx])
        prompt_remaining = int(tokens[example_idx] - loss_tokens[example_idx])
        length = min(remaining, token_capacity, prompt_remaining + loss_capacity)
        loss_length = max(length - prompt_remaining, 0)
        tokens[example_idx] = remaining - length or np.inf
        loss_tokens[example_idx] -= loss_length
        return (example_idx, int(lengths[example_idx]) - remaining, length), loss_length

    def select_next_example(token_capacity: int, loss_capacity: int) -> int | None:
        """Return the index of the best example to pack or split next, or ``None``.

        The dot product omits the segment term because every piece uses exactly one segment.
        """
        scores = tokens * (token_capacity / limits.tokens**2)
        scores += loss_tokens * (loss_capacity / limits.loss_tokens**2)
        scores[(tokens > token_capacity) | (loss_tokens > loss_capacity)] = 0
        if scores[best_idx := int(scores.argmax())] > 0:
            return best_idx
        can_split = (
            limits.padding is not None
            and token_capacity > limits.padding
            and loss_capacity > 0
        )
        return int(tokens.argmin()) if can_split and tokens.min() < np.inf else None

    def fill_sequence(example_idx: int | None) -> list[Piece]:
        pieces = []
        token_capacity = limits.tokens
        loss_capacity = limits.loss_tokens
        while example_idx is not None:
            piece, loss_length = take_piece(example_idx, token_capacity, loss_capacity)
            pieces.append(piece)
            token_capacity = token_capacity - piece[2]
            loss_capacity = loss_capacity - loss_length
            has_capacity = token_capacity > 0 and len(pieces) < limits.segments
            example_idx = (
                select_next_example(token_capacity, loss_capacity)
                if has_capacity
                else None
            )
        return pieces

    for example_idx in range(len(lengths)):
        while (
            limits.tokens < tokens[example_idx] < np.inf
            or loss_tokens[example_idx] > limits.loss_tokens
        ):
            yield fill_sequence(example_idx)
    while (
        example_idx := select_next_example(limits.tokens, limits.loss_tokens)
    ) is not None:
        yield fill_sequence(example_idx)


def _tokenize_block(
    block: pa.RecordBatch, tokenizer: ByteBpe, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's concatenated token ids, example lengths, and prompt lengths."""
    content, byte_offsets = to_utf8_buffers(block["text"])
    split_offsets = np.repeat(byte_offsets, 2)[:-1]
    split_offsets[1::2] += block["prompt_bytes"].to_numpy()
    token_ids, token_offsets = tokenizer.encode(to_binary_array(content, split_offsets))
    release_freed_memory()
    return (
        np.insert(token_ids, token_offsets[2::2], end_id),
        np.diff(token_offsets[::2]) + 1,
        np.diff(token_offsets)[::2],
    )


def _build_pieces_batch(
    sequences: list[list[Piece]],
    first_sequence_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
) -> pa.RecordBatch:
    indexed_pieces = [
        (idx, *piece) for idx, pieces in enumerate(sequences) for piece in pieces
    ]
    sequence_idx, example_idx, start, length = np.array(indexed_pieces).T
    piece_offsets = lengths_to_offsets(length)
    source_offsets = lengths_to_offsets(lengths)[example_idx] + start
    packed = np.concatenate(
        [
            token_ids[offset : offset + size]
            for offset, size in zip(source_offsets, length, strict=True)
        ]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(example_idx),
            "start": start,
            "length": length,
            "loss_tokens": np.clip(
                start + length - prompt_lengths[example_idx], 0, length
            ),
            "doc_tokens": lengths[example_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_offsets[:-1]
            - piece_offsets[np.searchsorted(sequence_idx, sequence_idx)],
            "token_ids": to_binary_array(packed, _ID_BYTES * piece_offsets),
        }
    )
