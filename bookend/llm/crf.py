"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Chains are stored as ragged arrays: one feature row per element, plus the offsets of each chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from bookend.llm.arrays import concat_ranges

# Log-odds beyond this bound are effectively certain, and are clipped to avoid overflow in products.
_MAX_LOG_ODDS = 60


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters.

    The emission score of label 1 is ``features @ weights``, and the transition score from label
    ``i`` to label ``j`` is ``transitions[i, j]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its whole chain."""
        return _Posterior(self, features, offsets).marginals


def fit_chains(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1.0
) -> ChainModel:
    """Fit a CRF to ``labels`` by maximum likelihood, with an L2 ``penalty`` on its parameters."""
    non_initial = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.append(labels @ features, transition_counts)

    def build_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = _Posterior(build_model(parameters), features, offsets)
        expected = np.append(posterior.marginals @ features, posterior.expected_steps())
        value = posterior.log_partition() + parameters @ (
            penalty / 2 * parameters - observed
        )
        return value, expected - observed + penalty * parameters

    return build_model(_minimize_lbfgs(loss, np.zeros(len(observed))))


class _Posterior:
    """The forward and backward messages of all chains. Both include an element's own evidence."""

    def __init__(self, model: ChainModel, features: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.log_odds = features @ model.weights
        odds = np.exp(self.log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self.evidence = np.stack([np.ones_like(odds), odds])
        self.steps = np.exp(model.transitions)
        self.later = np.flatnonzero(concat_ranges(0, lengths))
        self.forward = _forward_messages(self.evidence, self.steps, lengths)
        self.backward = _forward_messages(
            self.evidence[:, ::-1], self.steps.T, lengths[::-1]
        )[:, ::-1]
        joint = self.forward * self.backward / self.evidence
        self.marginals = joint[1] / joint.sum(axis=0)

    def expected_steps(self) -> np.ndarray:
        forward = self.forward[:, self.later - 1]
        backward = self.backward[:, self.later]
        pair_scores = forward[:, None] * self.steps[:, :, None] * backward[None]
        return (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)

    def log_partition(self) -> float:
        incoming = np.ones_like(self.evidence)
        incoming[:, self.later] = self.steps.T @ self.forward[:, self.later - 1]
        clip_correction = np.maximum(self.log_odds - _MAX_LOG_ODDS, 0).sum()
        return np.log((incoming * self.evidence).sum(axis=0)).sum() + clip_correction


def _forward_messages(
    evidence: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each element's label distribution, given its chain up to and including it.

    This is a prefix product of 2 x 2 matrices. Each pass doubles the span that a product covers,
    so a chain of a million elements takes twenty vectorised passes.
    """
    positions = concat_ranges(0, lengths)
    products = np.where(positions > 0, transitions[:, :, None], 1.0) * evidence[None]
    stride = 1
    while stride < lengths.max(initial=0):
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        np.divide(
            combined,
            combined.sum(axis=(0, 1)),
            out=right,
            where=positions[stride:] >= stride,
        )
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimize a strictly convex ``loss``, which returns its value and gradient, using L-BFGS."""
    value, gradient = loss(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= 1e-6 * (1 + abs(value)):
            break
        step /= max(1.0, np.abs(step).max())
        while (trial := loss(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        gradient = gradient + step * (
            alphas.pop() - grad_diff @ gradient / (step @ grad_diff)
        )
    return gradient
