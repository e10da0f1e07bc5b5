"""Linear-chain conditional random field (CRF) with binary labels, vectorized over a batch of sequences."""

from dataclasses import dataclass

import numpy as np

from hangarcast.llm import ragged
from hangarcast.llm.optimize import minimize


@dataclass(frozen=True)
class ChainCrf:
    """Scores a label sequence as the sum of `features @ weights` over items labelled 1, plus the transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire sequence."""
        return self.forward_backward(features, offsets)[0][:, 1].sum(axis=0)

    def forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise marginals indexed by [previous label, label, item], and the summed log partition functions.

        The label before a sequence's first item is treated as 0 and adds no transition score. Both passes use a
        parallel prefix scan over the potential matrices, so a sequence of n items takes O(log n) array operations.
        """
        seq_ids = ragged.segment_ids(offsets)
        n_before = np.arange(len(seq_ids)) - offsets[seq_ids]
        n_after = offsets[seq_ids + 1] - 1 - np.arange(len(seq_ids))
        log_potentials = np.where(
            n_before > 0,
            self.transitions[:, :, None],
            np.array([0.0, -np.inf])[:, None, None],
        )
        log_potentials[:, 1] += (features * self.weights).sum(axis=1)

        log_alpha = _log_prefix_products(log_potentials, n_before)[0]
        suffix_products = _log_prefix_products(
            log_potentials.swapaxes(0, 1)[:, :, ::-1], n_after[::-1]
        )[:, :, ::-1]
        prev_log_alpha = np.where(n_before > 0, np.roll(log_alpha, 1, axis=1), 0)
        log_beta = np.where(
            n_after > 0, np.roll(np.logaddexp(*suffix_products), -1, axis=1), 0
        )
        log_z = np.logaddexp(*log_alpha)
        joint = np.exp(
            prev_log_alpha[:, None]
            + log_potentials
            + log_beta[None]
            - log_z[offsets[seq_ids + 1] - 1]
        )
        return joint, float(log_z[n_after == 0].sum())

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> "ChainCrf":
        """Fit the CRF to labelled sequences by maximum likelihood with L2 regularization."""
        non_initial = np.flatnonzero(
            np.arange(len(labels)) > offsets[ragged.segment_ids(offsets)]
        )
        transition_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def unpack(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            joint, log_z = unpack(parameters).forward_backward(features, offsets)
            expected = np.concatenate(
                [
                    joint[:, 1].sum(axis=0) @ features,
                    joint[:, :, non_initial].sum(axis=2).ravel(),
                ]
            )
            loss = (
                log_z - observed @ parameters + l2_penalty / 2 * parameters @ parameters
            )
            return loss, expected - observed + l2_penalty * parameters

        return unpack(minimize(objective, np.zeros(len(observed)), max_steps=50))


def _log_prefix_products(matrices: np.ndarray, n_before: np.ndarray) -> np.ndarray:
    """Compute log-space prefix products of 2 x 2 matrices, each covering an item and its `n_before` predecessors."""
    products, stride = matrices.copy(), 1
    while len(indices := np.flatnonzero(n_before >= stride)):
        left = products[:, :, indices - stride]
        right = products[:, :, indices]
        products[:, :, indices] = np.logaddexp(
            left[:, :1] + right[None, 0], left[:, 1:] + right[None, 1]
        )
        stride *= 2
    return products
