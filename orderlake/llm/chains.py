"""A linear-chain conditional random field over hashed features, in numpy.

A chain is a sequence of tokens; each token has the same number of feature
numbers (places in the weight table).  Chains are padded to one length and
computed side by side, step by step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - most).sum(axis=axis, keepdims=True)) + most).squeeze(axis)


@dataclass
class ChainField:
    """weights: features x labels; moves: score of label j after label i."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Label scores of tokens, from their feature numbers (last axis)."""
        return self.weights[features].sum(axis=-2)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best label sequence of each chain (Viterbi); scores: chains x steps x labels."""
        n, steps, _ = scores.shape
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        ends = [best]
        for t in range(1, steps):
            options = best[:, :, None] + self.moves
            back[:, t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[:, t]
            ends.append(best)
        labels = np.zeros((n, steps), np.int8)
        rows = np.arange(n)
        now = np.stack(ends, axis=1)[rows, lengths - 1].argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            inside = t < lengths
            labels[inside, t] = now[inside]
            now = np.where(inside, back[rows, t, now], now)
        return labels

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label at each token (forward-backward)."""
        return self._sweep(scores, lengths)[0]

    def _sweep(self, scores, lengths):
        steps = scores.shape[1]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, steps):
            forward[:, t] = _sum_exp(forward[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
        for t in range(steps - 2, -1, -1):
            ahead = _sum_exp(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t + 1 < lengths)[:, None], ahead, 0)
        total = _sum_exp(forward[np.arange(len(scores)), lengths - 1], 1)
        inside = (np.arange(steps) < lengths[:, None])[:, :, None]
        return np.where(inside, np.exp(forward + backward - total[:, None, None]), 0), forward, backward, total

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int,
            turns: int = 150, rate: float = 0.1, shrink: float = 1e-3, importance: np.ndarray | None = None) -> ChainField:
        """Maximise the regularised likelihood of labelled chains by Adam.

        features: chains x steps x features a token; labels: chains x steps;
        importance: a weight for each chain.
        """
        model = cls(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
        steps = labels.shape[1]
        inside = np.arange(steps) < lengths[:, None]
        importance = np.ones(len(labels)) if importance is None else importance
        target = np.eye(n_labels)[labels] * inside[:, :, None]
        after = inside[:, 1:, None, None]
        target_moves = (target[:, :-1, :, None] * target[:, 1:, None, :]) if steps > 1 else None
        used = np.unique(features[inside])
        place = np.zeros(n_features, np.int64)
        place[used] = np.arange(len(used))
        tokens = place[features[inside]]
        state = [np.zeros((2, len(used), n_labels)), np.zeros((2, n_labels, n_labels))]
        for turn in range(1, turns + 1):
            scores = model.scores(features)
            chance, forward, backward, total = model._sweep(scores, lengths)
            gap = ((target - chance) * importance[:, None, None])[inside]
            slope = np.stack([np.bincount(tokens.ravel(), np.repeat(gap[:, k], tokens.shape[1]), len(used))
                              for k in range(n_labels)], axis=1)
            slope_moves = np.zeros_like(model.moves)
            if steps > 1:
                pair = np.exp(np.where(after, forward[:, :-1, :, None] + model.moves
                                       + (scores + backward)[:, 1:, None, :] - total[:, None, None, None], -np.inf))
                slope_moves = ((target_moves - pair) * importance[:, None, None, None]).sum(axis=(0, 1))
            size = importance.sum()
            for k, (values, change) in enumerate(((model.weights[used], slope), (model.moves, slope_moves))):
                change = change / size - shrink * values
                state[k][0] = 0.9 * state[k][0] + 0.1 * change
                state[k][1] = 0.99 * state[k][1] + 0.01 * change ** 2
                step = rate * (state[k][0] / (1 - 0.9 ** turn)) / (np.sqrt(state[k][1] / (1 - 0.99 ** turn)) + 1e-8)
                if k == 0:
                    model.weights[used] = values + step
                else:
                    model.moves = values + step
        return model


def padded(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains values[bounds[i]:bounds[i + 1]], none empty, as one array filled up with zeros; their lengths."""
    lengths = np.diff(bounds)
    out = np.zeros((len(lengths), int(lengths.max(initial=1)), *values.shape[1:]), values.dtype)
    inside = np.arange(out.shape[1]) < lengths[:, None]
    out[inside] = values
    return out, lengths
