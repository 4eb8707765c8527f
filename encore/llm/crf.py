"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

All sequences are concatenated into flat arrays. Step t of each recursion processes the t-th item of every sequence.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score is ``features @ weights`` for label 1 and zero for label 0. A transition from label a to
    label b adds ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the most likely labels as booleans, using Viterbi decoding. Ties resolve to label 1."""
        steps, (from_0, from_1) = _timestep_indices(is_first), self.transitions
        # With two labels, only the score margin of the best path ending in 1 over the best ending in 0 is needed.
        margin = features @ self.weights
        for idx in steps:
            best_scores = np.maximum(from_0, margin[idx - 1, None] + from_1)
            margin[idx] += best_scores[:, 1] - best_scores[:, 0]
        labels = margin >= 0
        for idx in reversed(steps):
            labels[idx - 1] = (
                margin[idx - 1] >= (from_0 - from_1)[labels[idx].astype(int)]
            )
        return labels


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    is_first: np.ndarray,
    l2: float = 1.0,
    max_iter: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with BFGS."""
    steps = _timestep_indices(is_first)
    labels = labels.astype(int)
    next_idx = np.flatnonzero(~is_first)
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4),
        ]
    )

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = _forward_backward(
            build_model(params), features, is_first, steps
        )
        loss = log_partition - observed @ params + l2 / 2 * params @ params
        return loss, expected - observed + l2 * params

    identity, params = np.eye(len(observed)), np.zeros(len(observed))
    hessian = identity * len(next_idx) / 4
    hessian[:-4, :-4] = features.T @ features / 4
    inv_hessian = np.linalg.inv(hessian + l2 * identity)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_iter):
        update = -inv_hessian @ gradient
        if -gradient @ update < 1e-7 * (1 + loss):
            break
        while (trial := loss_and_gradient(params + update))[
            0
        ] > loss + 1e-4 * gradient @ update:
            update /= 2
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(update, gradient_delta) / (
            gradient_delta @ update
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(
            update, update
        ) / (gradient_delta @ update)
        params, (loss, gradient) = params + update, trial
    return build_model(params)


def _timestep_indices(is_first: np.ndarray) -> list[np.ndarray]:
    """Group item indices by timestep, starting with the second item of each sequence."""
    indices = np.arange(len(is_first))
    timesteps = indices - np.maximum.accumulate(np.where(is_first, indices, 0))
    return np.split(
        np.argsort(timesteps, kind="stable"), np.cumsum(np.bincount(timesteps))[:-1]
    )[1:]


def _forward_backward(
    crf: ChainCrf, features: np.ndarray, is_first: np.ndarray, steps: list[np.ndarray]
) -> tuple[float, np.ndarray]:
    """Compute the log partition function and the expected feature and transition counts using forward-backward."""
    scores = np.column_stack([np.zeros(len(features)), features @ crf.weights])
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for idx in steps:
        forward[idx] += np.logaddexp(
            *(
                forward[idx - 1, label, None] + crf.transitions[label]
                for label in (0, 1)
            )
        )
    for idx in reversed(steps):
        next_scores = scores[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            *(
                next_scores[:, label, None] + crf.transitions[:, label]
                for label in (0, 1)
            )
        )

    log_partition = np.logaddexp(*(forward + backward).T)
    next_idx = np.flatnonzero(~is_first)
    marginals = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
    next_scores = (scores + backward - log_partition[:, None])[next_idx, None, :]
    transition_counts = np.exp(
        forward[next_idx - 1, :, None] + crf.transitions + next_scores
    ).sum(axis=0)
    return log_partition[is_first].sum(), np.concatenate(
        [marginals @ features, transition_counts.ravel()]
    )
