"""Sort keys for vectors, based on randomly rotated and shifted Hilbert curves."""

import numpy as np

# A key has DIMENSIONS * BITS bits.
DIMENSIONS, BITS = 12, 5

# Grid width and maximum random shift, in standard deviations of the projected sample.
GRID_WIDTH, MAX_SHIFT = 8.0, 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int16, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    # Interleaving these bits gives the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


class ShiftedCurves:
    """A set of Hilbert curves, each with its own random projection, scaled to fit a sample of the vectors.

    Maximum inner product search differs from nearest-neighbour search. To make their rankings agree, items get an
    extra coordinate that places them on a sphere of radius ``max_norm``, and queries are scaled onto its equator.
    """

    def __init__(
        self, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> None:
        self.size = sample.shape[1]
        self._max_norm = max_norm
        points = self._lift_items(sample)
        rng = np.random.default_rng(seed)
        random_matrices = rng.normal(
            size=(n_curves, points.shape[1], min(DIMENSIONS, points.shape[1]))
        )
        self._projections = np.linalg.qr(random_matrices).Q
        projected = points @ self._projections
        self._spreads = np.maximum(projected.std(axis=1), 1e-9)
        shifts = rng.uniform(-MAX_SHIFT, MAX_SHIFT, self._spreads.shape)
        self._centres = projected.mean(axis=1) + self._spreads * shifts

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return one row of Hilbert keys per curve. Points outside the grid are clipped to its bounds."""
        points = (
            self._lift_queries(vectors) if as_queries else self._lift_items(vectors)
        )
        keys = []
        for projection, centre, std in zip(
            self._projections, self._centres, self._spreads
        ):
            unit_coords = (points @ projection - centre) / (std * GRID_WIDTH) + 0.5
            keys.append(
                hilbert_index(np.clip(unit_coords * 2**BITS, 0, 2**BITS - 1), BITS)
            )
        return np.array(keys)

    def _lift_items(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._max_norm
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0)))
        )

    @staticmethod
    def _lift_queries(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            (
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
                np.zeros(len(vectors)),
            )
        )
