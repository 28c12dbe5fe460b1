"""A linear-chain conditional random field with two labels, for many short sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Weights of label 1 against label 0, and scores of a label (row) followed by a label (column)."""

    weights: np.ndarray
    steps: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of the labels by an item's own features."""
        score = np.clip(((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)
        return np.stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))], 1)


def _order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the sequences from long to short, and for each position how many sequences reach it."""
    starts = np.cumsum(lengths) - lengths
    longest = np.argsort(-lengths, kind="stable")
    reach = np.searchsorted(-lengths[longest], -np.arange(lengths.max(initial=0)), "left")
    return starts[longest], lengths[longest], reach


def marginals(emissions: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each item's probability of label 1, and the expected counts of label pairs."""
    starts, sizes, reach = _order(lengths)
    move = np.exp(steps)
    forward, backward = np.zeros_like(emissions), np.ones_like(emissions)
    for at, n in enumerate(reach):
        now = starts[:n] + at
        value = emissions[now] * (forward[now - 1] @ move if at else 1.0)
        forward[now] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for at in range(len(reach) - 1, 0, -1):
        now = starts[: reach[at]] + at
        ahead = emissions[now] * backward[now]
        both = forward[now - 1][:, :, None] * move * ahead[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        value = ahead @ move.T
        backward[now - 1] = value / value.sum(1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(1), pairs


def best_labels(emissions: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi: the most probable labels of each sequence as a whole."""
    starts, sizes, reach = _order(lengths)
    score, came = np.log(emissions), np.zeros(emissions.shape, np.int8)
    for at, n in enumerate(reach):
        if at:
            now = starts[:n] + at
            options = score[now - 1][:, :, None] + steps
            came[now] = options.argmax(1)
            score[now] += options.max(1)
    labels = np.zeros(len(emissions), np.int8)
    for at in range(len(reach) - 1, -1, -1):
        now = starts[: reach[at]] + at
        last = sizes[: reach[at]] == at + 1
        after = np.minimum(now + 1, len(labels) - 1)
        labels[now] = np.where(last, score[now].argmax(1), came[after, labels[after]])
    return labels


def train(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> ChainModel:
    """The weights that make the given labels most probable, by gradient steps with adapted sizes."""
    mean, scale = features.mean(0), features.std(0) + 1e-6
    scaled = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    model = ChainModel(np.zeros(scaled.shape[1]), np.zeros((2, 2)), mean, scale)
    inside = np.ones(len(labels), bool)
    inside[np.cumsum(lengths) - lengths] = False
    after = np.flatnonzero(inside)
    seen = np.bincount(2 * labels[after - 1].astype(int) + labels[after], minlength=4).reshape(2, 2)
    size = scaled.shape[1]
    first, second = np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(1, rounds + 1):
        chance, pairs = marginals(model.emissions(features), model.steps, lengths)
        slope = np.concatenate([scaled.T @ (labels - chance), (seen - pairs).ravel()]) / len(labels)
        slope -= decay * np.concatenate([model.weights, model.steps.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        step = 0.1 * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        model.weights = model.weights + step[:size]
        model.steps = model.steps + step[size:].reshape(2, 2)
    return model
