"""Forward-backward for a linear-chain conditional random field (Lafferty et al., 2001)."""

import numpy as np

# Lower bound on potentials, so underflow never gives a label zero probability.
_PROBABILITY_FLOOR = 1e-100


class LinearChainPosterior:
    """Label posteriors for a batch of sequences, vectorized across sequences at each time step.

    ``emissions`` has one row of label scores per item, with the sequences concatenated.
    ``transitions[a, b]`` is the score for a transition from label a to label b.
    """

    def __init__(
        self, emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._moves = np.exp(transitions - transitions.max())
        self._potentials = (
            np.exp(emissions - emissions.max(axis=1, keepdims=True))
            + _PROBABILITY_FLOOR
        )
        self._steps = np.arange(len(emissions)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )

        # Pack items in time-major order, longest sequence first, so the sequences active at each
        # step are a prefix of those active at the previous step.
        batch_sizes = np.bincount(self._steps)
        offsets = np.cumsum(batch_sizes) - batch_sizes
        ranks = np.argsort(np.argsort(-lengths))
        packed_indices = offsets[self._steps] + np.repeat(ranks, lengths)
        step_spans = list(
            zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist())
        )
        potentials = np.empty_like(self._potentials)
        potentials[packed_indices] = self._potentials
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        ones = np.ones_like(self._moves)
        for prev, curr, count in step_spans:
            belief = forward[prev : prev + count].dot(self._moves)
            forward[curr : curr + count] *= belief / belief.dot(ones)
        transposed = self._moves.T.copy()
        for prev, curr, count in reversed(step_spans):
            belief = (
                potentials[curr : curr + count] * backward[curr : curr + count]
            ).dot(transposed)
            backward[prev : prev + count] = belief / belief.dot(ones)
        self._forward = forward[packed_indices]
        self._backward = backward[packed_indices]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item."""
        weights = self._forward * self._backward
        return weights / weights.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        target_indices = np.flatnonzero(self._steps)
        source_weights = self._forward[target_indices - 1]
        target_weights = (
            self._potentials[target_indices] * self._backward[target_indices]
        )
        normalizers = (source_weights @ self._moves * target_weights).sum(
            axis=1, keepdims=True
        )
        return self._moves * (source_weights.T @ (target_weights / normalizers))
