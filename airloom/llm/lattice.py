"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table randomly projects a vector onto a few 8-dimensional blocks and quantizes each block to the nearest
point of E8, the best known lattice quantizer in eight dimensions (Jégou et al., "Query-adaptive locality
sensitive hashing", 2008). Quantization follows Conway and Sloane, "Fast quantizing and decoding algorithms for
lattice quantizers and codes" (1982).
"""

import math
from dataclasses import dataclass

import numpy as np

# Projections are scaled so that the per-coordinate difference of a pair at the threshold has this standard deviation.
_SPREAD = 0.16
# At that scale, each additional block reduces random collisions by roughly this factor at the same recall.
_SELECTIVITY = 70
_TRIALS = 20_000


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8, whose coordinates are all integers or all half-integers, with an even sum."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer).sum(-1) <= np.square(
        points - half_integer
    ).sum(-1)
    return np.where(is_integer_closer[..., None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1)[..., None]
    return rounded + np.copysign(
        is_max_error & (rounded.sum(-1) % 2 == 1)[..., None], error
    )


def nearest_root_vectors(residuals: np.ndarray) -> np.ndarray:
    """Return the E8 root vector (one of 240 nearest-neighbour offsets) best aligned with each quantization residual."""
    magnitude = np.abs(residuals)
    rank = magnitude.argsort(-1).argsort(-1)
    integer = np.copysign(rank >= 6, residuals)
    # A half-integer root has an even number of negative coordinates, so the smallest one may need a sign flip.
    flip_mask = (rank == 0) & (np.signbit(residuals).sum(-1) % 2 == 1)[..., None]
    half_integer = np.copysign(0.5, residuals) * np.where(flip_mask, -1, 1)
    return np.where(
        ((integer - half_integer) * residuals).sum(-1)[..., None] >= 0,
        integer,
        half_integer,
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: each table maps a vector to its own cell plus the nearest neighbouring cell for each block."""

    tables: int
    blocks: int
    scale: float
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, threshold: float, recall: float) -> "LatticeHash":
        """Choose enough blocks for few random collisions per vector, and enough tables for ``recall`` at the threshold.

        Collision probability depends only on distance, so it is estimated from random pairs without reading any data.
        """
        blocks = max(math.ceil(math.log(max(n_vectors, 1), _SELECTIVITY)), 2)
        scale = _SPREAD / math.sqrt(max(2 - 2 * threshold, 1e-12))
        rng = np.random.default_rng(0)
        hasher = cls(1, blocks, scale)
        points = rng.uniform(0, 2, (_TRIALS, 1, blocks, 8))
        cells = hasher._cells(points)
        perturbed_cells = hasher._cells(points + rng.normal(0, _SPREAD, points.shape))
        collision_prob = (
            (cells[:, :, None] == perturbed_cells[:, None, :]).any((1, 2)).mean()
        )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), blocks, scale
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of bucket IDs per unit vector. Vectors of different dimensions get different IDs."""
        dimension = unit_vectors.shape[1]
        shape = (self.tables, self.blocks, 8)
        rng = np.random.default_rng([self.seed, dimension])
        projection = rng.normal(0, self.scale, (dimension, math.prod(shape)))
        shift = rng.uniform(0, 2, shape)
        batch_size = max(2**17 // math.prod(shape), 1)
        batches = (
            unit_vectors[i : i + batch_size] @ projection
            for i in range(0, len(unit_vectors), batch_size)
        )
        return (
            np.concatenate(
                [self._cells(batch.reshape(-1, *shape) + shift) for batch in batches]
            )
            + dimension
        )

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Compute cell IDs with a random linear hash, so a neighbour's ID is the cell's ID plus the offset's hash."""
        coefficients = np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.tables, self.blocks, 9)
        )

        def hash_coords(coordinates: np.ndarray) -> np.ndarray:
            return ((2 * coordinates).astype(np.int64) * coefficients[..., :8]).sum(-1)

        centres = nearest_lattice_points(points)
        cell_ids = (hash_coords(centres) + coefficients[..., 8]).sum(-1, keepdims=True)
        return np.concatenate(
            [cell_ids, cell_ids + hash_coords(nearest_root_vectors(points - centres))],
            -1,
        ).reshape(len(points), -1)
