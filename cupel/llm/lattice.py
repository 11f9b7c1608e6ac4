"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice.

E8 is the best known quantiser in eight dimensions and decodes in a few operations (Conway and
Sloane, 1982). Its cells are more spherical than a grid's, so fewer close pairs span two cells.
"""

import math
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

# The normalised second moment of an E8 cell: the variance of its quantisation error per dimension.
_CELL_VARIANCE = 929 / 12960
# Bounds on the per-block collision probability of two unrelated vectors.
_COARSEST, _FINEST = 1 / 30, 1 / 900
# Fixed-point scales for vectors and projections. Rounding to them makes all sums exact, so a vector
# hashes to the same cells on every machine and in every batch.
_VECTOR_STEPS = 2.0**20
_PROJECTION_STEPS = 2.0**16


@cache
def roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8: the offsets from a lattice point to its neighbours."""
    integers = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.vstack(
        [
            integers[(integers**2).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        ]
    )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of its D8 and D8 + 1/2 candidates."""
    d8_points = _nearest_even_sum(points)
    coset_points = _nearest_even_sum(points - 0.5) + 0.5
    errors = [
        ((points - candidate) ** 2).sum(axis=1, keepdims=True)
        for candidate in (d8_points, coset_points)
    ]
    return np.where(errors[0] <= errors[1], d8_points, coset_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table randomly projects a vector to ``8 * blocks`` dimensions, divides
    by ``width``, and hashes it to the nearest cell and the ``probes`` next nearest."""

    tables: int
    blocks: int
    width: float
    probes: int
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys for each vector and table: the home cell, then the probed cells."""
        quantised = np.rint(unit_vectors * _VECTOR_STEPS) / _VECTOR_STEPS
        keys = [
            self._keys(quantised @ projection + shift, multipliers)
            for projection, shift, multipliers in _random_table_params(
                self, unit_vectors.shape[1]
            )
        ]
        return np.stack(keys, axis=1)

    def _keys(self, projected: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Compute home and probe keys. The hash is linear, so a probe key takes one addition."""
        num_vectors = len(projected)
        flat = projected.reshape(-1, 8)
        points = nearest_points(flat)
        home_keys = (2 * points).astype(np.int64).reshape(
            num_vectors, -1
        ) @ multipliers[1:] + multipliers[0]
        key_offsets = (
            multipliers[1:].reshape(-1, 8) @ (2 * roots()).astype(np.int64).T
        ).ravel()
        probe_scores = ((flat - points) @ roots().T).reshape(num_vectors, -1)
        keys = [home_keys]
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(num_vectors), best_probe] = -np.inf
            keys.append(home_keys + key_offsets[best_probe])
        return np.stack(keys, axis=1)

    def meeting_chance(self, cosine: float, trials: int = 4000) -> float:
        """Estimate the per-table collision probability of two vectors with this cosine similarity.

        Their projections are always Gaussians with that correlation, so no sample data is needed.
        """
        rng = np.random.default_rng(self.seed)
        left, noise = rng.standard_normal((2, trials, 8 * self.blocks)) / self.width
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        shifts = rng.uniform(0, 2, left.shape)
        multipliers = _random_table_params(self, 1)[0][2]
        left_keys, right_keys = (
            self._keys(projected + shifts, multipliers) for projected in (left, right)
        )
        return float(
            ((left_keys[:, :1] == right_keys) | (right_keys[:, :1] == left_keys))
            .any(axis=1)
            .mean()
        )


@cache
def _random_table_params(
    hashing: LatticeHash, dimensions: int
) -> list[tuple[np.ndarray, ...]]:
    """Generate the projection matrix, lattice shift and key multipliers for each table."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    projected_dims = 8 * hashing.blocks

    def quantise(values: np.ndarray) -> np.ndarray:
        return np.rint(values * _PROJECTION_STEPS) / _PROJECTION_STEPS

    return [
        (
            quantise(rng.standard_normal((dimensions, projected_dims)) / hashing.width),
            quantise(rng.uniform(0, 2, projected_dims)),
            rng.integers(-(2**63), 2**63, projected_dims + 1) | 1,
        )
        for _ in range(hashing.tables)
    ]


def tune_lattice_hash(
    num_vectors: int, cosine: float, recall: float, probes: int, cell_rows: int
) -> LatticeHash:
    """Size cells for about ``cell_rows`` unrelated vectors, with enough tables to reach ``recall``
    for pairs whose similarity is exactly ``cosine``. Recall is higher for more similar pairs.
    """
    random_collision_prob = min(cell_rows / max(num_vectors, 1), _COARSEST)
    blocks = math.ceil(math.log(random_collision_prob) / math.log(_FINEST))
    # Unrelated projections differ by a Gaussian of variance 2, plus quantisation error.
    density = 4 * math.pi * random_collision_prob ** (1 / (4 * blocks))
    single_table = LatticeHash(
        1, blocks, math.sqrt(density / (1 - _CELL_VARIANCE * density)), probes
    )
    table_recall = min(single_table.meeting_chance(cosine), 0.9)
    if not table_recall:
        raise ValueError(
            f"a cosine of {cosine} is too low for hashing to separate {num_vectors} rows"
        )
    return replace(
        single_table,
        tables=math.ceil(math.log(1 - recall) / math.log(1 - table_recall)),
    )
