"""PartEnum signatures: two sets with high Jaccard similarity are guaranteed to share at least one.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Sets of similar size
fall in a common size band. Each band hash-partitions the feature domain into groups, and each
group into a few parts. For every group, the leave-one-out subsets of its parts are enumerated, and
a signature is the projection of a set onto one such subset. Two sets that differ by at most one
feature in a group share one of its signatures. It therefore takes two differences for all of a
group's signatures to mismatch, and similar sets have too few differences to do so in every group.

More groups are used than this guarantee requires, so a set can prune its most frequent signatures
(empty or boilerplate ones), which would produce false-positive candidates. As in prefix filtering,
all sets use the same signature ordering, and each keeps enough of its rarest signatures that any
similar set must share one. Both sets then retain the rarest signature they have in common.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import floor

import numpy as np

from routeloom.llm.arrays import extend_hashes

_SMALLEST_BAND = 6
_NEVER_RARE_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PartEnum:
    """Signature generator for a Jaccard ``threshold``, with ``parts`` parts per group."""

    threshold: Fraction
    parts: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.parts < 2:
            raise ValueError(f"needs 0 < threshold <= 1 and at least two parts: {self}")

    def is_similar(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        union = left_size + right_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def signatures(
        self, features: np.ndarray, frequencies: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute the signatures of one set.

        Args:
            features: 64-bit hashes of the set's features that also occur in another set.
            frequencies: Number of sets containing each of those features.
            size: Total number of features in the set, including unique ones.
        """
        # Maximum Hamming distance to a similar set, excluding this set's unique features.
        max_distance = floor(len(features) / self.threshold) - size
        if max_distance < 0:
            return features[:0]
        # A pair is matched in the size band of its larger set.
        bands = range(
            _get_size_band(size),
            _get_size_band(max(size, len(features) + max_distance)) + 1,
        )
        return np.concatenate(
            [self._in_band(band, features, frequencies, max_distance) for band in bands]
        )

    def _in_band(
        self,
        band: int,
        features: np.ndarray,
        frequencies: np.ndarray,
        max_distance: int,
    ) -> np.ndarray:
        num_groups = floor(2**band * (1 / self.threshold - 1)) + 1
        part_indices = (features % (num_groups * self.parts)).astype(np.int64)
        part_hashes = np.zeros((num_groups, self.parts), np.uint64)
        min_frequencies = np.full((num_groups, self.parts), _NEVER_RARE_SENTINEL)
        np.add.at(part_hashes.ravel(), part_indices, features)
        np.minimum.at(min_frequencies.ravel(), part_indices, frequencies)

        # The signature at each part's index hashes all the other parts in its group.
        seeds = np.arange(part_hashes.size, dtype=np.uint64) << 8 | band
        signatures = extend_hashes(
            seeds, (part_hashes.sum(1, keepdims=True) - part_hashes).ravel()
        )
        lowest, second_lowest = np.sort(min_frequencies, axis=1).T[:2, :, None]
        order = np.lexsort(
            (
                signatures,
                np.where(min_frequencies == lowest, second_lowest, lowest).ravel(),
            )
        )

        # One difference can change a group's first signature; changing its last too takes another.
        ranks = order.argsort().reshape(num_groups, self.parts)
        prefix_cutoffs = np.sort(np.append(ranks.min(axis=1), ranks.max(axis=1)))
        return signatures[order[: prefix_cutoffs[max_distance] + 1]]


def _get_size_band(size: int) -> int:
    """Return the size band, where band ``b`` covers ``2 ** (b - 1) < size <= 2 ** b``."""
    return max((size - 1).bit_length(), _SMALLEST_BAND)
