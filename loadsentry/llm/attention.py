"""A small causal self-attention language model in numpy.

It predicts the class of the next token from the classes of the 16 to 31 tokens
before it. Texts are cut into blocks of 16; a window is a block and the one
before it, and only the newer block is scored, so that overlapping windows
score each token once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
# Scores stop here, far above what training yields, so that exp stays finite.
MOST = np.float32(60)
# Windows scored at once, and positions whose next class is weighed at once, so that these stay in the processor's cache.
SCORED, WEIGHED = 128, 256
# Powers of two are faster to compute than those of e.
LOG2E = np.float32(np.log2(np.e))
# How far each place of a window lies behind each newer position; negative for those after it.
BACK = np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK)
SHAPES = ("embed", "query", "key", "value", "distance", "out", "bias")


class Attention:
    """Parameters for ``classes`` predicted classes; ``classes`` itself starts a text and ``classes + 1`` is padding."""

    def __init__(self, class_rates: np.ndarray, width: int = 16, seed: int = 7):
        n, rng = len(class_rates), np.random.default_rng(seed)
        table = lambda: (rng.standard_normal((n + 2, width)) * 0.1).astype(np.float32)
        self.classes = n
        self.embed, self.query, self.key, self.value = table(), table(), table(), table()
        self.distance = np.zeros(2 * BLOCK, np.float32)
        self.out = (rng.standard_normal((width, n)) * 0.1).astype(np.float32)
        self.bias = np.log(class_rates).astype(np.float32)
        self.squares = np.float32(1e-6)  # of all steps so far

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in SHAPES])

    def load(self, flat: np.ndarray) -> Attention:
        at = 0
        for name in SHAPES:
            old = getattr(self, name)
            setattr(self, name, flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return self

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """How much a class looks at another, for all pairs, and how much more or less at each place of a window."""
        half, scale = MOST / 2, np.float32(self.query.shape[1] ** -0.5)
        pairs = np.exp(np.minimum(self.query @ self.key.T * scale, half))
        pairs[:, self.classes + 1] = 0
        return pairs, np.where(BACK < 0, 0, np.exp(np.minimum(self.distance[np.maximum(BACK, 0)], half)))

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of what follows each newer position of ``windows`` (n, 48); 0 for padding.

        How much a position looks at another depends on two classes and their
        distance alone, so it is looked up; see :meth:`tables`.
        """
        pairs, near = self.tables()
        # The last column adds up the weights.
        values = np.hstack([self.value, np.ones((len(self.value), 1), np.float32)])
        reach, rates, powers = np.ascontiguousarray(self.out.T), np.exp(self.bias), self.out * LOG2E
        totals = np.empty(SCORED * BLOCK, np.float32)
        chances = np.empty((len(windows), BLOCK), np.float32)
        for at in range(0, len(windows), SCORED):
            part = windows[at:at + SCORED].astype(np.intp)
            own, known, following = part[:, BLOCK:2 * BLOCK], part[:, :2 * BLOCK], part[:, 2 * BLOCK:].ravel()
            # Clipping changes no index here, but is faster than checking them.
            weight = np.take(pairs, (own * len(pairs))[:, :, None] + known[:, None, :], mode="clip")
            weight *= near
            found = np.matmul(weight, np.take(values, known, axis=0, mode="clip"))
            hidden = np.take(self.embed, own, axis=0) + found[:, :, :-1] / (found[:, :, -1:] + np.float32(1e-30))
            hidden = hidden.reshape(-1, hidden.shape[2])
            real = following < self.classes
            target = np.where(real, following, 0)
            reached = np.einsum("ij,ij->i", np.take(reach, target, axis=0), hidden) + self.bias[target]
            for k in range(0, len(hidden), WEIGHED):
                each = hidden[k:k + WEIGHED] @ powers
                np.matmul(np.exp2(each, out=each), rates, out=totals[k:k + len(each)])
            chances[at:at + SCORED] = np.where(real, reached - np.log(totals[:len(hidden)]), 0).reshape(-1, BLOCK)
        return chances

    def gradient(self, known: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of the mean loss over ``following`` (n, 16), the classes that come next; padding counts nothing."""
        pairs, near = self.tables()
        size, width = len(pairs), self.embed.shape[1]
        classes, known = known.astype(np.int16), known.astype(np.intp)
        own = known[:, BLOCK:]
        cells = (own * size)[:, :, None] + known[:, None, :]
        weight = np.take(pairs, cells, mode="clip")
        weight *= near
        # The last column adds up the weights.
        value = np.take(np.hstack([self.value, np.ones((size, 1), np.float32)]), known, axis=0, mode="clip")
        found = np.matmul(weight, value)
        share = 1 / (found[:, :, -1:] + np.float32(1e-30))
        found = found[:, :, :-1] * share
        hidden = (np.take(self.embed, own, axis=0, mode="clip") + found).reshape(-1, width)

        d_hidden, d_out, d_bias = self.output_gradient(hidden, following.ravel())
        d_found = d_hidden.reshape(-1, BLOCK, width)
        d_found = np.concatenate([d_found, -np.einsum("ijk,ijk->ij", d_found, found)[:, :, None]], axis=2) * share
        d_value = np.matmul(weight.transpose(0, 2, 1), d_found[:, :, :-1]).reshape(-1, width)
        weight *= np.matmul(d_found, np.ascontiguousarray(value.transpose(0, 2, 1)))
        d_pairs = np.bincount(cells.ravel(), weight.ravel(), size * size).reshape(size, size) * width ** -0.5
        d_distance = np.bincount(np.maximum(BACK, 0).ravel(), weight.sum(axis=0).ravel(), 2 * BLOCK)
        parts = (sums_by_class(d_hidden, classes[:, BLOCK:].ravel(), size), d_pairs @ self.key, d_pairs.T @ self.query,
                 sums_by_class(d_value, classes.ravel(), size), d_distance, d_out, d_bias)
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)

    def output_gradient(self, hidden: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the mean loss, by ``hidden`` (n, width), by ``out`` and by ``bias``."""
        rates, powers = np.exp(self.bias), self.out * LOG2E
        back = np.ascontiguousarray((self.out * rates).T)
        known = following < self.classes
        target = np.where(known, following, 0)
        came, share = np.where(known, np.exp(-self.bias)[target], 0), known / np.float32(max(1, np.count_nonzero(known)))
        cells = np.arange(len(hidden)) % WEIGHED * self.classes + target
        left = np.hstack([hidden, np.ones((len(hidden), 1), np.float32)])
        d_hidden, d_out = np.empty_like(hidden), np.zeros((left.shape[1], self.classes), np.float32)
        for at in range(0, len(hidden), WEIGHED):
            part = slice(at, at + WEIGHED)
            # ``error`` times ``rates`` and ``scale`` is the chance of each class, less 1 for the one that came.
            error = hidden[part] @ powers
            np.exp2(error, out=error)
            total = error @ rates
            error.ravel()[cells[part]] -= total * came[part]
            scale = (share[part] / total)[:, None]
            d_out += (left[part] * scale).T @ error
            np.multiply(error @ back, scale, out=d_hidden[part])
        d_out *= rates
        return d_hidden, d_out[:-1], d_out[-1]

    def train(self, windows: np.ndarray, rate: float = 0.1, batch: int = 256) -> Attention:
        """One pass of adaptive gradient steps over ``windows`` (n, 48): what is known, then what follows.

        Steps get smaller with all that was trained before.
        """
        flat = self.flat()
        for at in range(0, len(windows), batch):
            part = windows[at:at + batch]
            step = self.gradient(part[:, :2 * BLOCK], part[:, 2 * BLOCK:])
            self.squares = self.squares + step * step
            flat = flat - rate * step / np.sqrt(self.squares)
            self.load(flat)
        return self


def sums_by_class(rows: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """The sum of the ``rows`` of each of ``size`` classes."""
    order = np.argsort(classes, kind="stable")
    ordered, sums = classes[order], np.zeros((size, rows.shape[1]), np.float32)
    starts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
    sums[ordered[starts]] = np.add.reduceat(np.take(rows, order, axis=0), starts, axis=0)
    return sums


def windows_of(classes: np.ndarray, start: int) -> np.ndarray:
    """All windows (n, 48) of a text given as classes: 32 known ones and, for the newer 16, those that follow."""
    n = -(-len(classes) // BLOCK)
    padding = start + 1
    known = np.full((n + 1) * BLOCK, padding, np.int32)
    known[BLOCK:BLOCK + len(classes)] = np.concatenate(([start], classes[:-1]))
    following = np.full(n * BLOCK, padding, np.int32)
    following[:len(classes)] = classes
    blocks = known.reshape(-1, BLOCK)
    return np.concatenate([blocks[:-1], blocks[1:], following.reshape(-1, BLOCK)], axis=1)
