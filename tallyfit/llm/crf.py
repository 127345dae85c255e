"""A binary linear-chain conditional random field (CRF), vectorized across chains.

The chains are concatenated, and ``positions`` holds each element's index within its chain. The score of a labelling
is the sum of the *emission* of each element labelled true, plus the *coupling* for each adjacent pair with the same
label. With two labels, message passing only needs one number per element: its log-odds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.optimize import minimize, sigmoid

FALSE, UNLABELLED, TRUE = -1, 0, 1

# Longer chains are split for training. This bounds the steps per pass, but drops one coupling term per split.
MAX_TRAINING_CHAIN_LENGTH = 128

_CLAMPED_LOG_ODDS = 1e3


class _ChainBatch:
    """Vectorized message passing, where each step processes the same position in every chain."""

    def __init__(self, positions: np.ndarray):
        self.followers = np.flatnonzero(positions > 0)
        self.lasts = np.flatnonzero(np.roll(positions, -1) == 0)
        self.steps = np.split(
            np.argsort(positions, kind="stable"),
            lengths_to_offsets(np.bincount(positions))[1:-1],
        )[1:]

    def forward(
        self, emissions: np.ndarray, coupling: float, combine: Callable = np.logaddexp
    ) -> np.ndarray:
        """Return each element's log-odds given its own and all preceding emissions."""
        log_odds = emissions.copy()
        for idx in self.steps:
            log_odds[idx] += _compute_message(log_odds[idx - 1], coupling, combine)
        return log_odds

    def backward(self, emissions: np.ndarray, coupling: float) -> np.ndarray:
        """Return each element's log-odds given its own and all following emissions."""
        log_odds = emissions.copy()
        for idx in reversed(self.steps):
            log_odds[idx - 1] += _compute_message(log_odds[idx], coupling, np.logaddexp)
        return log_odds

    def expect(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[float, np.ndarray, float]:
        """Return the log partition function, the marginals, and the expected number of same-label adjacent pairs."""
        forward = self.forward(emissions, coupling)
        backward = self.backward(emissions, coupling)
        left = forward[self.followers - 1]
        right = backward[self.followers]
        log_partition = (
            np.logaddexp(left, coupling).sum()
            + np.logaddexp(forward[self.lasts], 0).sum()
        )
        same_label_probs = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return (
            log_partition,
            sigmoid(forward + backward - emissions),
            same_label_probs.sum(),
        )


def _compute_message(
    log_odds: np.ndarray, coupling: float, combine: Callable
) -> np.ndarray:
    return combine(log_odds + coupling, 0) - combine(log_odds, coupling)


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF with emission scores ``bias + weights . features``."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each element's probability of being labelled true, using the forward-backward algorithm."""
        return _ChainBatch(positions).expect(self._emissions(features), self.coupling)[
            1
        ]

    def viterbi(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the most likely labelling of each chain. Ties resolve to true."""
        chains = _ChainBatch(positions)
        margins = chains.forward(self._emissions(features), self.coupling, np.maximum)
        labels = margins >= 0
        for idx in reversed(chains.steps):
            labels[idx - 1] = (
                margins[idx - 1] + np.where(labels[idx], self.coupling, -self.coupling)
                >= 0
            )
        return labels

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positions: np.ndarray,
        labels: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Maximize the likelihood of ``labels``, marginalizing over the ``UNLABELLED`` elements.

        ``penalty`` is the L2 regularization strength. With no labelled elements, both labels are equally likely.
        """
        chains = _ChainBatch(positions % MAX_TRAINING_CHAIN_LENGTH)
        feature_means = features.sum(axis=0, dtype=np.float64) / max(1, len(features))
        clamps = _CLAMPED_LOG_ODDS * labels

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[2:], params[0] - feature_means @ params[2:], params[1])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = model._emissions(features)
            free = chains.expect(emissions, model.coupling)
            clamped = chains.expect(emissions + clamps, model.coupling)
            log_ratio, residuals, coupling_gradient = (
                a - b for a, b in zip(free, clamped)
            )
            weight_gradient = (
                residuals.astype(features.dtype) @ features
                - residuals.sum() * feature_means
            )
            loss = log_ratio + clamps.clip(0).sum() + penalty * params @ params / 2
            return (
                loss,
                np.concatenate([[residuals.sum(), coupling_gradient], weight_gradient])
                + penalty * params,
            )

        return build_model(
            minimize(loss_and_gradient, np.zeros(features.shape[1] + 2), tolerance=1e-3)
        )

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias
