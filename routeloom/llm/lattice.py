"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

Each hash table randomly projects a vector onto blocks of eight coordinates and quantizes each
block to the nearest point of E8, the densest lattice in eight dimensions. Those points identify
the vector's cell (hash bucket). The closest neighbouring cells are also probed. See Jégou et al.,
"Query-Adaptative Locality Sensitive Hashing" (2008).
"""

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, pi, sqrt
from typing import Self

import numpy as np

from routeloom.llm.arrays import extend_hashes

# Per-coordinate standard deviation of the projected difference of two vectors at the threshold.
_SPREAD = 0.22
# The mean squared distance, per coordinate, from a random point to its nearest point of E8.
_SECOND_MOMENT = 929 / 12960
_RANDOM_COLLISIONS_PER_TABLE = 0.5
_CALIBRATION_PAIRS = 4096


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the lattice points nearest to ``points``, whose last axis has eight coordinates.

    E8 consists of the integer points with an even sum, and those same points shifted by one half.
    """
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    squared_errors = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    ]
    return np.where(
        squared_errors[0] <= squared_errors[1], integer_points, half_integer_points
    )


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a point of E8 to its nearest neighbours."""
    grid = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return grid[((grid**2).sum(axis=1) == 2) & (grid.sum(axis=1) % 2 == 0)]


_NEIGHBOUR_OFFSETS = shortest_vectors()


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe LSH tables.

    Attributes:
        min_cosine: The cosine similarity threshold that determines the cell size.
        tables: The number of independent hash tables.
        blocks: The number of lattice points combined into a cell hash.
        probes: The number of cells probed per vector and table, including the vector's own.
        seed: The random seed for the projections.
    """

    min_cosine: float
    tables: int
    blocks: int
    probes: int = 6
    seed: int = 0

    @classmethod
    def tuned(cls, min_cosine: float, recall: float, n_vectors: int) -> Self:
        """Tune the tables so that two vectors at ``min_cosine`` collide with probability ``recall``.

        Cells are sized so that a vector has few collisions with ``n_vectors`` unrelated vectors.
        """
        single_table = cls(min_cosine, tables=1, blocks=1)
        block_collision_prob = (
            2 * pi * (2 * single_table._scale() ** 2 + 2 * _SECOND_MOMENT)
        ) ** -4
        max_collision_prob = _RANDOM_COLLISIONS_PER_TABLE / (
            max(n_vectors, 1) * single_table.probes**2
        )
        single_table = replace(
            single_table,
            blocks=ceil(log(max_collision_prob) / log(min(block_collision_prob, 0.01))),
        )

        rng = np.random.default_rng(single_table.seed)
        points = rng.uniform(0, 2, (_CALIBRATION_PAIRS, single_table.blocks, 8))
        cells, perturbed_cells = map(
            single_table._probed,
            (points, points + rng.normal(0, _SPREAD, points.shape)),
        )
        table_recall = (
            (cells[:, :, None] == perturbed_cells[:, None, :]).any(axis=(1, 2)).mean()
        )
        table_recall = np.clip(table_recall, 1 / _CALIBRATION_PAIRS, recall)
        return replace(
            single_table, tables=ceil(log(1 - recall) / log(1 - table_recall))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit hashes of the cells that each unit vector probes across all tables."""
        rng, cells = np.random.default_rng(self.seed), []
        for table in range(self.tables):
            projection = rng.normal(
                0, self._scale(), (unit_vectors.shape[1], 8 * self.blocks)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            cell_hashes = self._probed(
                points.reshape(len(unit_vectors), self.blocks, 8)
            )
            cells.append(extend_hashes(cell_hashes, np.uint64(table)))
        return np.hstack(cells)

    def _scale(self) -> float:
        return _SPREAD / sqrt(max(2 - 2 * self.min_cosine, 1e-6))

    def _probed(self, points: np.ndarray) -> np.ndarray:
        """Return the hashes of each point's cell and its closest neighbouring cells.

        The hash is linear in the coordinates, so moving to a neighbour adds the offset's hash.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )
        nearest = nearest_e8(points)
        cell_hashes = ((2 * nearest).astype(np.int64) * coefficients).sum(axis=(1, 2))[
            :, None
        ]
        offset_hashes = (
            coefficients @ (2 * _NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).ravel()
        probe_costs = (
            (nearest - points).reshape(-1, 8) @ _NEIGHBOUR_OFFSETS.T
        ).reshape(len(points), -1)
        probe_indices = probe_costs.argpartition(self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        return np.hstack(
            [cell_hashes, cell_hashes + offset_hashes[probe_indices]]
        ).view(np.uint64)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round all coordinates; if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    has_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 != 0
    return rounded + (has_max_error & is_odd) * np.where(error < 0, -1, 1)
