"""Map random projections of unit vectors to keys on shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 12
BITS = 5
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves with independent projection axes and shifts.

    Neighbouring vectors that are far apart on one curve can still be close on another.
    """

    axes: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int = 0) -> ShiftedCurves:
        """Generate random curves, scaled so that the sample's distribution fills the hypercube."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        axes = np.linalg.qr(
            rng.normal(size=(num_curves, num_dims, min(AXES, num_dims)))
        )[0]
        projected = sample @ axes
        means = projected.mean(axis=1, keepdims=True)
        stds = projected.std(axis=1, keepdims=True) + 1e-9
        return cls(axes, means, stds, rng.uniform(0, MAX_SHIFT, means.shape))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each unit vector, with one row per curve."""
        # Approximate the normal CDF so that the coordinates are roughly uniform.
        uniform = 0.5 + 0.5 * np.tanh(
            0.85 * (vectors @ self.axes - self.centres) / self.spreads
        )
        cells = ((uniform + self.shifts) / (1 + MAX_SHIFT) * 2**BITS).astype(np.int16)
        return hilbert_keys(np.moveaxis(cells, -1, 0), BITS)


def hilbert_keys(coordinates: np.ndarray, num_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given integer coordinates along the first axis.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = np.array(coordinates, order="C")
    for level in range(num_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(num_bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
