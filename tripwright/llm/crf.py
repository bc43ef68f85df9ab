"""A linear-chain conditional random field with two labels, trained and decoded for many sequences at once."""

from __future__ import annotations

import numpy as np

CONTENT, BOILERPLATE = 0, 1


class LineField:
    """Scores of a boilerplate label per feature, and of passing from one label to the next."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels (Viterbi); sequence i has the rows ``first[i]`` up to ``first[i + 1]``.

        All sequences advance together, the longest first, so each step is one array
        operation over those that still have a row.
        """
        score = np.zeros((len(features), 2))
        score[:, BOILERPLATE] = features @ self.weights
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        heads, lengths = first[:-1][order], lengths[order]
        came_from = np.zeros((len(features), 2), np.int8)
        for t in range(1, int(lengths[0]) if len(lengths) else 0):
            now = heads[: np.searchsorted(-lengths, -t, "left")] + t
            ways = score[now - 1][:, :, None] + self.steps
            came_from[now] = ways.argmax(axis=1)
            score[now] += ways.max(axis=1)
        labels = np.zeros(len(features), np.int8)
        last = first[1:][np.diff(first) > 0] - 1
        labels[last] = score[last].argmax(axis=1)
        for t in range(int(lengths[0]) - 1 if len(lengths) else 0, 0, -1):
            now = heads[: np.searchsorted(-lengths, -t, "left")] + t
            labels[now - 1] = came_from[now, labels[now]]
        return labels

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, start: LineField, rounds: int = 150) -> LineField:
        """Maximum likelihood by gradient ascent, drawn towards ``start`` so that few rows can't mislead it.

        All sequences advance together, the longest first, as in ``decode``.  Chances are
        scaled to a sum of 1 at every row, so long sequences don't vanish.
        """
        weights, steps = start.weights.copy(), start.steps.copy()
        lengths = np.sort(np.diff(first))[::-1]
        heads = first[:-1][np.argsort(-np.diff(first), kind="stable")]
        # Rows by their place in a sequence: place t has the rows at[t] up to at[t + 1].
        counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        at = np.concatenate([[0], np.cumsum(counts)])
        rows = np.concatenate([np.zeros(0, np.int64), *(heads[:n] + t for t, n in enumerate(counts))])
        x, y = features[rows], labels[rows]
        later = np.arange(at[min(1, len(counts))], len(rows))
        before = later - np.repeat(counts[:-1], counts[1:])
        seen = np.bincount(2 * y[before] + y[later], minlength=4).reshape(2, 2)
        gradient_sum = np.full(len(weights) + 4, 1e-8)
        for _ in range(rounds):
            likely = 1 / (1 + np.exp(-x @ weights))
            here, turn = np.column_stack([1 - likely, likely]), np.exp(steps)
            forward, backward = here.copy(), np.ones_like(here)
            for t in range(1, len(counts)):
                now, last = slice(at[t], at[t + 1]), slice(at[t - 1], at[t - 1] + counts[t])
                ahead = forward[last] @ turn * here[now]
                forward[now] = ahead / ahead.sum(axis=1, keepdims=True)
            for t in range(len(counts) - 1, 0, -1):
                now, last = slice(at[t], at[t + 1]), slice(at[t - 1], at[t - 1] + counts[t])
                back = (here[now] * backward[now]) @ turn.T
                backward[last] = back / back.sum(axis=1, keepdims=True)
            both = forward * backward
            pairs = forward[before][:, :, None] * turn * (here * backward)[later][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            up = np.concatenate([
                (y - both[:, 1] / both.sum(axis=1)) @ x - (weights - start.weights),
                (seen - expected - (steps - start.steps)).reshape(-1),
            ])
            gradient_sum += up**2
            move = 0.5 * up / np.sqrt(gradient_sum)
            weights += move[:-4]
            steps += move[-4:].reshape(2, 2)
        return cls(weights, steps)
