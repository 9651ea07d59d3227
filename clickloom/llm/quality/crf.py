"""A linear-chain conditional random field (Lafferty et al., ICML 2001) with two labels, 0 and 1."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clickloom.llm.batches import segment_ids

# Training splits long sequences into chunks of this length so they can be stacked as rows of one array.
_RUN_LENGTH = 64
_MOMENTUM = 0.95


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score `features @ weights` for label 1 and score `transitions[a, b]` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2: float = 0.1,
        steps: int = 400,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log-likelihood of the labelled sequences by accelerated gradient ascent."""
        positions = (np.arange(len(labels)) - bounds[segment_ids(bounds)]) % _RUN_LENGTH
        chunk_ids = np.cumsum(positions == 0) - 1
        successor_indices = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
        )

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            marginals, expected_transitions = cls._of(parameters)._expectations(
                features, chunk_ids, positions
            )
            gradient = np.concatenate(
                [
                    (labels - marginals) @ features,
                    observed_transitions - expected_transitions.ravel(),
                ]
            )
            return (gradient - l2 * parameters) / max(len(labels), 1)

        parameters = velocity = np.zeros(features.shape[1] + 4)
        for _ in range(steps):
            velocity = _MOMENTUM * velocity + 0.5 * compute_gradient(
                parameters + _MOMENTUM * velocity
            )
            parameters = parameters + velocity
        return cls._of(parameters)

    @classmethod
    def _of(cls, parameters: np.ndarray) -> "ChainCrf":
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def _expectations(
        self, features: np.ndarray, chunk_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward to get each item's marginal for label 1 and the expected transition counts."""
        shape = (chunk_ids.max(initial=0) + 1, positions.max(initial=0) + 1)
        mask = np.zeros(shape, bool)
        mask[chunk_ids, positions] = True
        scores = np.zeros((*shape, 2))
        scores[chunk_ids, positions, 1] = features @ self.weights

        forward = scores.copy()
        backward = np.zeros_like(scores)
        for pos in range(1, shape[1]):
            forward[:, pos] += np.logaddexp.reduce(
                forward[:, pos - 1, :, None] + self.transitions, axis=1
            )
        for pos in range(shape[1] - 1, 0, -1):
            message = np.logaddexp.reduce(
                self.transitions + (scores[:, pos] + backward[:, pos])[:, None], axis=2
            )
            backward[:, pos - 1] = np.where(mask[:, pos, None], message, 0)

        log_z = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
        marginals = np.exp(
            (forward + backward)[chunk_ids, positions, 1] - log_z[chunk_ids]
        )
        pairwise_scores = (
            forward[:, :-1, :, None]
            + self.transitions
            + (scores + backward)[:, 1:, None]
        )
        return marginals, np.exp(
            (pairwise_scores - log_z[:, None, None, None])[mask[:, 1:]]
        ).sum(axis=0)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence as booleans, breaking ties in favour of label 1."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        paths = (
            _viterbi(scores[start:end], transitions)
            for start, end in pairwise(bounds.tolist())
            if start < end
        )
        return np.frombuffer(b"".join(paths), bool)


def _viterbi(scores: list[float], transitions: list[list[float]]) -> bytearray:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1 = 0.0, scores[0]
    backpointers = bytearray()
    for score in scores[1:]:
        backpointer_0 = best_1 + trans_10 >= best_0 + trans_00
        backpointer_1 = best_1 + trans_11 >= best_0 + trans_01
        backpointers.extend((backpointer_0, backpointer_1))
        best_0, best_1 = (
            best_1 + trans_10 if backpointer_0 else best_0 + trans_00,
            score + (best_1 + trans_11 if backpointer_1 else best_0 + trans_01),
        )
    path = bytearray([best_1 >= best_0])
    for offset in range(len(backpointers) - 2, -1, -2):
        path.append(backpointers[offset + path[-1]])
    return path[::-1]
