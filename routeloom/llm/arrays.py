"""Hashing and grouping of NumPy arrays, for use inside tasks."""

import numpy as np

# The odd multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def extend_hashes(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences, from those of their last items and of all items before."""
    mixed = (prefixes ^ (prefixes >> 30)) * _HASH_MULTIPLIERS[0] + items
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and lastly where the final one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in rising order, and the place of each given one among them.

    Several times faster than ``np.unique``: positions ride in the low bits of a plain sort, which
    leaves a stable sort next to nothing to do.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = np.bitwise_and(tagged, low_bits, out=tagged).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered.sort(kind="stable")
    is_new = is_run_start(ordered)
    places = np.empty(len(hashes), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], places


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and lastly where they end."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches of these lengths, the number of its stretch."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches of these lengths, its place in its stretch."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
