"""Texts as tasks see them: in blocks of bounded size, cut into words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import lengths_to_offsets, run_bounds

_TEXT_BATCH_BYTES = 2**19


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null stands as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """Only ``doc_id``, ``text`` and ``more``, so that no other column can clash with a result."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *more)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that end with the first ``text`` to reach ``block_bytes``.

    Each row counts for ``row_bytes`` beyond its text, which bounds the rows of a block too.
    """
    held, room = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_bytes
        bounds, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(np.searchsorted(bounds, bounds[start] + room), len(batch))
            held.append(batch[start:stop])
            room = room - (bounds[stop] - bounds[start])
            start = stop
            if room <= 0:
                # A slice keeps its whole batch alive, so none is held while the block is in use.
                held = [pa.concat_batches(held)]
                room = block_bytes
                yield held.pop()
    if held:
        yield pa.concat_batches(held)


def split_text_batches(texts: pa.Array) -> list[pa.Array]:
    """Non-null texts in one or more short runs, for steps that need many times their size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    ends = pairwise(run_bounds(starts // _TEXT_BATCH_BYTES))
    return [texts[start:stop] for start, stop in ends] or [texts]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, one after the other, and the bounds of each text in them."""
    texts = texts.cast(pa.binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``content`` between consecutive byte positions, without a copy."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts, with each distinct word held once.

    Attributes:
        distinct: The distinct words, as bytes.
        indices: For every word of every text in turn, its place in ``distinct``.
        lengths: The number of words of each text.
    """

    distinct: pa.BinaryArray
    indices: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """The runs of anything but ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().cast(pa.binary())
        is_word = pc.greater(pc.binary_length(words), 0)
        owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        return cls._of(words.filter(is_word), np.bincount(owners, minlength=len(texts)))

    @classmethod
    def between_cuts(cls, texts: pa.Array, may_cut: np.ndarray) -> Self:
        """The parts left by cutting between all bytes ``a, b`` with ``may_cut[a, b]``."""
        content, bounds = to_utf8_buffers(texts)
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[1:-1] = may_cut[content[:-1], content[1:]]
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        return cls._of(
            to_binary_array(content, cuts), np.diff(np.searchsorted(cuts, bounds))
        )

    @classmethod
    def _of(cls, words: pa.BinaryArray, lengths: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word of every text in turn."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
            self.indices
        ]
