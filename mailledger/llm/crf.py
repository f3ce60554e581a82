"""Linear-chain conditional random field over words, in numpy.

A word's features are rows of one hashed weight table.  All chains of a batch are
handled as a single long one that starts afresh at marked words.  It is cut into
blocks that advance side by side: products of the step matrices carry the state
across block borders, so the results are exact however long a chain is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Rows of the weight table.
TABLE_BITS = 17


def slots(hashes: np.ndarray, template: int) -> np.ndarray:
    """Rows of the weight table for the values of one feature template."""
    salted = (hashes ^ np.uint64(template * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
    return (salted >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class Features:
    """``rows`` of the weight table, an array per template, and a ``score`` known of each label beforehand, which the model scales."""

    rows: list[np.ndarray]
    score: np.ndarray | None = None


@dataclass
class Chain:
    labels: int
    weights: np.ndarray = field(init=False)
    moves: np.ndarray = field(init=False)
    start: np.ndarray = field(init=False)
    scale: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.weights = np.zeros((1 << TABLE_BITS, self.labels), dtype=np.float32)
        self.moves = np.zeros((self.labels, self.labels), dtype=np.float32)
        self.start = np.zeros(self.labels, dtype=np.float32)
        self.scale = np.ones(1, dtype=np.float32)

    def emissions(self, features: Features) -> np.ndarray:
        out = np.zeros((len(features.rows[0]), self.labels), dtype=np.float32)
        for rows in features.rows:
            out += self.weights[rows]
        if features.score is not None:
            out += self.scale * features.score
        return out

    def _blocks(self, emissions: np.ndarray, first: np.ndarray, neutral: float) -> tuple[np.ndarray, np.ndarray]:
        """Emissions (step, label, block) and chain starts (step, block); the last block is filled up with chains of their own."""
        steps = max(1, min(256, int(np.sqrt(len(first)))))
        blocks = -(-len(first) // steps)
        spare = blocks * steps - len(first)
        scores = np.concatenate([emissions, np.full((spare, self.labels), neutral, emissions.dtype)]).reshape(blocks, steps, -1)
        starts = np.concatenate([first, np.ones(spare, dtype=bool)]).reshape(blocks, steps)
        return np.ascontiguousarray(scores.transpose(1, 2, 0)), np.ascontiguousarray(starts.T)

    def forward_backward(self, emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's label probabilities, and how often each move between labels is expected in all."""
        count, labels = emissions.shape
        if not count:
            return emissions, np.zeros((labels, labels))
        given, starts = self._blocks(np.exp(emissions - emissions.max(axis=1, keepdims=True)), first, 1)
        moves, begin = np.exp(self.moves), np.exp(self.start)[:, None]
        steps, _, blocks = given.shape

        # product[i, j]: weight of all ways from label i before the block to label j at this step.
        product = np.broadcast_to(np.eye(labels, dtype=np.float32)[:, :, None], (labels, labels, blocks)).copy()
        for t in range(steps):
            new = moves.T @ product
            s = np.flatnonzero(starts[t])
            if len(s):
                new[:, :, s] = product[:, :, s].sum(axis=1, keepdims=True) * begin
            new *= given[t]
            product = new / new.max(axis=(0, 1))
        before, after = np.empty((labels, blocks), np.float32), np.empty((labels, blocks), np.float32)
        state = np.full(labels, 1 / labels, dtype=np.float32)
        for b in range(blocks):
            before[:, b] = state
            state = state @ product[:, :, b]
            state /= state.sum()
        state = np.ones(labels, dtype=np.float32)
        for b in range(blocks - 1, -1, -1):
            after[:, b] = state
            state = product[:, :, b] @ state
            state /= state.sum()

        alpha, beta = np.empty_like(given), np.empty_like(given)
        state = before
        for t in range(steps):
            state = np.where(starts[t], begin, moves.T @ state) * given[t]
            state /= state.sum(axis=0)
            alpha[t] = state
        state = after
        for t in range(steps - 1, -1, -1):
            beta[t] = state
            state = np.where(starts[t], 1, moves @ (given[t] * state))
            state /= state.sum(axis=0)
        flat = lambda x: x.transpose(2, 0, 1).reshape(-1, labels)[:count]
        found = alpha * beta
        found /= found.sum(axis=1, keepdims=True)
        alpha, ahead = flat(alpha)[:-1], flat(given * beta)[1:]
        total = ((alpha @ moves) * ahead).sum(axis=1)
        share = np.where(first[1:], 0, 1 / np.maximum(total, 1e-30))
        return flat(found), moves * ((alpha * share[:, None]).T @ ahead)

    def best_labels(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels of each chain as a whole (Viterbi)."""
        count, labels = emissions.shape
        if not count:
            return np.zeros(0, dtype=np.int8)
        given, starts = self._blocks(emissions.astype(np.float32), first, 0)
        steps, _, blocks = given.shape
        moves, begin = self.moves[:, :, None], self.start[:, None]
        best = np.where(np.eye(labels, dtype=bool), 0, -np.inf).astype(np.float32)[:, :, None].repeat(blocks, axis=2)
        for t in range(steps):
            new = (best[:, :, None] + moves).max(axis=1)
            s = np.flatnonzero(starts[t])
            if len(s):
                new[:, :, s] = best[:, :, s].max(axis=1, keepdims=True) + begin
            best = new + given[t]
            best -= best.max(axis=(0, 1))
        state, before = np.zeros(labels, np.float32), np.empty((labels, blocks), np.float32)
        for b in range(blocks):
            before[:, b] = state
            state = (state[:, None] + best[:, :, b]).max(axis=0)
            state -= state.max()
        came = np.empty((steps, labels, blocks), dtype=np.int8)
        state = before
        for t in range(steps):
            step = state[:, None] + np.where(starts[t], begin[None], moves)
            came[t] = step.argmax(axis=0)
            state = step.max(axis=0) + given[t]
            state -= state.max(axis=0)
        # From each label at a block's end back to the label before the block; then through the blocks.
        back = np.arange(labels, dtype=np.int8)[:, None].repeat(blocks, axis=1)
        for t in range(steps - 1, -1, -1):
            back = np.take_along_axis(came[t], back, axis=0)
        last, label = np.empty(blocks, dtype=np.int64), int(state[:, -1].argmax())
        for b in range(blocks - 1, -1, -1):
            last[b] = label
            label = int(back[label, b])
        out, rows = np.empty((steps, blocks), dtype=np.int8), np.arange(blocks)
        for t in range(steps - 1, -1, -1):
            out[t] = last
            last = came[t][last, rows]
        return out.T.reshape(-1)[:count]

    def fit(self, features: Features, first: np.ndarray, truth: np.ndarray, steps: int = 40, rate: float = 0.1, keep: float = 1e-4) -> Chain:
        """Raises the likelihood of ``truth`` given the words, by Adam on all of them at once."""
        known = np.eye(self.labels, dtype=np.float32)[truth]
        same = ~first[1:]
        moved = np.zeros_like(self.moves)
        np.add.at(moved, (truth[:-1][same], truth[1:][same]), 1)
        parts = [self.weights, self.moves, self.start, self.scale]
        mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        size = np.float32(len(truth))
        for k in range(1, steps + 1):
            found, expected = self.forward_backward(self.emissions(features), first)
            error = known - found
            slope = np.zeros_like(self.weights)
            for label in range(self.labels):
                for rows in features.rows:
                    slope[:, label] += np.bincount(rows, error[:, label], len(slope))
            known_scale = (error * features.score).sum() if features.score is not None else 0
            slopes = [slope, moved - expected, error[first].sum(axis=0), np.array([known_scale])]
            for part, g, m, v in zip(parts, slopes, mean, square, strict=True):
                g = g / size - keep * part
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                part += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
        return self

