"""The skip-gram loss, and an update step that reduces it for one embedding matrix while the other is fixed.

A word-context pair has the logit ``word . context - ln(negatives)``. Each co-occurrence of the pair contributes the
logistic loss of that logit. Negative samples are included by their expected count for every token in the vocabulary,
using the quadratic upper bound on their loss that is tight at zero vectors (Jaakkola and Jordan, 2000). That sum needs
only the mean and second moment of the fixed vectors, so nothing is sampled and no two contexts are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pagetrail.operators.learning.shards import Tile

MAX_DIMENSIONS = 512
# Trailing columns after the vector in a step's output: co-occurrence count and loss. Both sum over a token's chunks.
TOTALS = ("sightings", "loss")
# The curvature of the logistic loss is at most 1/4, so a step that assumes over half of that cannot increase the loss.
_CURVATURE = 1 / 7


@dataclass(frozen=True)
class SkipGramConfig:
    """Skip-gram training settings.

    Training stops once loss improvements are shrinking and the relative improvement falls below ``tolerance``.
    ``shrinkage`` regularises each vector towards zero with roughly the weight of that many co-occurrences, which
    keeps rare words from overfitting. ``broadcast_bytes`` limits the size of the vectors sent to every task in each
    step, and likewise of the ranked token strings; it affects the execution plan, not the model.
    """

    dimensions: int = 100
    window: int = 5
    negatives: int = 5
    tolerance: float = 2e-3
    shrinkage: float = 100.0
    seed: int = 42
    broadcast_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not 0 < self.dimensions <= MAX_DIMENSIONS:
            raise ValueError(f"dimensions must lie from 1 to {MAX_DIMENSIONS}")
        if min(self.window, self.negatives) < 1:
            raise ValueError("window and negatives must be at least 1")
        if not (self.tolerance >= 1e-6 and self.shrinkage > 0):
            raise ValueError("tolerance must be at least 1e-6, and shrinkage positive")


def moment_sums(
    vectors: np.ndarray, pair_counts: np.ndarray, smoothed_counts: np.ndarray
) -> np.ndarray:
    """Return partial moment sums: the weighted sum of outer products, with the weighted vector sum as the last row."""
    vectors_f64 = vectors.astype(np.float64)
    return np.vstack(
        [(vectors_f64.T * smoothed_counts) @ vectors_f64, pair_counts @ vectors_f64]
    )


class TrainingStep:
    """One update step against fixed vectors, given their :func:`moment_sums` and total co-occurrence count."""

    def __init__(self, settings: SkipGramConfig, sums: np.ndarray, pair_count: float):
        self.settings = settings
        second_moment = sums[:-1] / max(pair_count, 1)
        mean = sums[-1] / max(pair_count, 1)
        eigvals, eigvecs = np.linalg.eigh(second_moment)
        is_significant = eigvals > 1e-5 * eigvals.max()
        eigvals = eigvals[is_significant]
        eigvecs = eigvecs[:, is_significant]
        self._second = second_moment.astype(np.float32)
        self._inverse = ((eigvecs / eigvals) @ eigvecs.T).astype(np.float32)
        self._root = ((eigvecs * np.sqrt(eigvals)) @ eigvecs.T).astype(np.float32)
        self._shift = math.log(settings.negatives)
        self._pull = (settings.negatives / (1 + settings.negatives) * mean).astype(
            np.float32
        )
        self._bend = settings.negatives * (
            math.tanh(self._shift / 2) / (2 * self._shift) if self._shift else 0.25
        )

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Transform fitted vectors to the basis in which their distances match the distances between their logits."""
        return vectors @ self._root

    def attraction(self, tile: Tile, own: np.ndarray) -> np.ndarray:
        """Return a tile's attraction term, followed by the ``TOTALS`` columns.

        The attraction term is the negative gradient of the positive-pair loss with respect to the ``own`` vectors.
        """
        pair_counts = tile.counts / np.float32(self.settings.window)
        logits = tile.products(own) - np.float32(self._shift)
        centred_sigmoid = 0.5 * np.tanh(0.5 * logits)
        positive_loss = tile.totals(
            pair_counts
            * (np.maximum(-logits, 0) - np.log(0.5 + np.abs(centred_sigmoid)))
        )
        return np.column_stack(
            [
                tile.combined(pair_counts * (0.5 - centred_sigmoid)),
                tile.totals(pair_counts),
                positive_loss,
            ]
        )

    def curvature(self, tile: Tile, direction: np.ndarray) -> np.ndarray:
        """Return the unscaled curvature bound of a tile's loss along each token's ``direction``."""
        return tile.totals(
            tile.counts
            / np.float32(self.settings.window)
            * tile.products(direction) ** 2
        )[:, None]

    def direction(self, own: np.ndarray, attraction: np.ndarray) -> np.ndarray:
        """Return the update direction of each ``own`` vector, given its :meth:`attraction` summed over all tiles."""
        pair_counts = attraction[:, -len(TOTALS), None]
        smoothed_counts = pair_counts + np.float32(self.settings.shrinkage)
        # Normalise each token's subproblem; otherwise terms cubic in a frequent word's counts would overflow.
        gradient = (
            attraction[:, : -len(TOTALS)] - pair_counts * self._pull
        ) / smoothed_counts - self._resistance(own)
        return gradient @ self._inverse

    def taken(
        self,
        own: np.ndarray,
        attraction: np.ndarray,
        curvature_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the updated ``own`` vectors, followed by the ``TOTALS`` columns.

        The :meth:`attraction`, summed over all of a token's chunks, determines the update direction. The step size
        comes from the :meth:`curvature` along that direction, which ``curvature_fn`` must sum over the same chunks.
        """
        pair_counts, positive_loss = attraction[:, -len(TOTALS) :].T
        smoothed_counts = pair_counts + np.float32(self.settings.shrinkage)
        penalty_gradient = self._resistance(own)
        direction = self.direction(own, attraction)
        squared_norm = np.maximum(np.vecdot(direction, direction @ self._second), 1e-30)
        inverse_step_size = (
            self._bend
            + _CURVATURE
            * (curvature_fn(direction)[:, 0] / smoothed_counts)
            / squared_norm
        )

        loss_at_zero = self.settings.negatives * math.log1p(1 / self.settings.negatives)
        loss = (
            positive_loss
            + pair_counts * (loss_at_zero + own @ self._pull)
            + smoothed_counts * np.vecdot(own, penalty_gradient) / 2
        )
        return np.column_stack(
            [own + direction / inverse_step_size[:, None], pair_counts, loss]
        )

    def _resistance(self, own: np.ndarray) -> np.ndarray:
        return np.float32(self._bend) * (own @ self._second)
