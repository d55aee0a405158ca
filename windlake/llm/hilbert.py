"""Sort keys for vectors along randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_AXES = 10
_BITS_PER_AXIS = 6


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell. `cells` has one row per axis.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1) == 1
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves over normalized vectors, each with its own projection and shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int) -> "Curves":
        """Draw random orthogonal projections, scaled so that the sample spans each grid."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        dimensions = sample.shape[1]
        centre = unit_vectors.mean(axis=0)
        gaussian = rng.normal(size=(count, max(dimensions, _AXES), _AXES))
        projections = np.linalg.qr(gaussian).Q[:, :dimensions]
        std = ((unit_vectors - centre) @ projections).std(axis=1, keepdims=True)
        return cls(
            centre, projections / np.maximum(std, 1e-9), rng.random((count, _AXES))
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        centred = _normalize_vectors(vectors) - self.centre
        columns = []
        for projection, shift in zip(self.projections, self.shifts, strict=True):
            # Approximate the normal CDF so that the grid cells are evenly populated.
            uniform = 0.5 + 0.5 * np.tanh(0.85 * (centred @ projection))
            cells = (0.75 * uniform + 0.25 * shift) * (1 << _BITS_PER_AXIS)
            columns.append(compute_hilbert_keys(cells.T, _BITS_PER_AXIS))
        return np.column_stack(columns)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
