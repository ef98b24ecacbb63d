"""A gated recurrent network over word symbols, in numpy.

The next symbol's probability is factored: first its class, then the symbol
within the class, so a step costs about the square root of the vocabulary.
Training is backpropagation truncated to windows, with the state carried
from window to window.
"""

from __future__ import annotations

import numpy as np

STATE = 32
LANES, WINDOW = 256, 24
#: Shorter texts are cut into fewer lanes, to be learnt in so many windows.
WINDOWS = 200
STEP = 0.02


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _softmax(logits: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the chosen column of each row, and of all columns."""
    if logits.max() > 60:
        logits -= logits.max(axis=1, keepdims=True)
    p = np.exp(logits, out=logits)
    p /= (p @ np.ones(p.shape[1], dtype=p.dtype))[:, None]
    return p[rows, chosen], p


class GatedNetwork:
    """Symbols 0 to n - 1; symbol 0 ends a document and also begins one."""

    def __init__(self, counts: np.ndarray):
        """``counts``: how often each symbol occurs, from which the network starts."""
        n = len(counts)
        self.per_class = int(np.ceil(np.sqrt(n)))
        self.classes = int(np.ceil(n / self.per_class))
        order = np.argsort(-counts, kind="stable")
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(n)
        self.cls, self.within = place // self.per_class, place % self.per_class
        random = np.random.default_rng(7)
        f = np.float32
        grid = np.full((self.classes, self.per_class), -30.0, dtype=f)  # no symbol there
        share = np.maximum(counts, 0.1) / np.maximum(counts, 0.1).sum()
        of_class = np.bincount(self.cls, weights=share, minlength=self.classes)
        grid[self.cls, self.within] = np.log(share / of_class[self.cls])
        self.weights = {
            "inputs": (0.1 * random.standard_normal((n, 3 * STATE))).astype(f),
            "recurrent": (random.standard_normal((STATE, 3 * STATE)) / np.sqrt(STATE)).astype(f),
            "class_out": np.zeros((STATE, self.classes), dtype=f), "class_bias": np.log(of_class).astype(f),
            "word_out": np.zeros((self.classes, STATE, self.per_class), dtype=f), "word_bias": grid,
        }

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs."""
        x, own = self.weights["inputs"][symbols], h @ self.weights["recurrent"]
        gates = _sigmoid(x[:, :2 * STATE] + own[:, :2 * STATE])
        update, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
        return new + update * (h - new), update, reset, new, own[:, 2 * STATE:]

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None):
        """Natural log probability of each target after its state.

        With ``gradients``, sets the output weights' gradients of the negative
        sum in it and also returns the gradient by state.
        """
        w, order = self.weights, np.argsort(self.cls[targets], kind="stable")
        states, cls, within = states[order], self.cls[targets[order]], self.within[targets[order]]
        rows = np.arange(len(targets))
        chosen, p = _softmax(states @ w["class_out"] + w["class_bias"], rows, cls)
        if gradients is not None:
            p[rows, cls] -= 1
            gradients["class_out"], gradients["class_bias"] = states.T @ p, p.sum(axis=0)
            gradients["word_out"], gradients["word_bias"] = np.zeros_like(w["word_out"]), np.zeros_like(w["word_bias"])
            by_state = p @ w["class_out"].T
        bounds = np.searchsorted(cls, np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[c], bounds[c + 1])
            h, at = states[own], rows[:bounds[c + 1] - bounds[c]]
            probability, p = _softmax(h @ w["word_out"][c] + w["word_bias"][c], at, within[own])
            chosen[own] *= probability
            if gradients is not None:
                p[at, within[own]] -= 1
                gradients["word_out"][c], gradients["word_bias"][c] = h.T @ p, p.sum(axis=0)
                by_state[own] += p @ w["word_out"][c].T
        out = np.empty_like(chosen)
        out[order] = np.log(np.maximum(chosen, np.float32(1e-37)))
        if gradients is None:
            return out
        placed = np.empty_like(by_state)
        placed[order] = by_state
        return out, placed

    def train(self, symbols: np.ndarray, first_rate: float = STEP, last_rate: float = STEP / 10) -> None:
        """Fit to documents that follow one another, each ended by symbol 0.

        They are cut into lanes that advance together.  Lanes overlap by a few
        symbols where their number does not divide the text.
        """
        n = len(symbols) - 1
        if n < 1:
            return
        count = min(LANES, -(-n // (WINDOW * WINDOWS)))
        length = -(-n // count)
        starts = np.linspace(0, n - length, count).astype(np.int64)
        lanes = symbols[starts + np.arange(length + 1)[:, None]]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        h = np.zeros((count, STATE), dtype=np.float32)
        for steps, start in enumerate(range(0, length, WINDOW), 1):
            gradients, used, h = self._window(lanes[start:start + WINDOW + 1], h)
            rate = (first_rate + (last_rate - first_rate) * start / length) / (1 - 0.9 ** steps)
            for k, g in gradients.items():
                rows = used if k == "inputs" else slice(None)  # only symbols that occur in the window
                g /= count
                mean[k][rows] = m = 0.9 * mean[k][rows] + np.float32(0.1) * g
                square[k][rows] = v = 0.99 * square[k][rows] + np.float32(0.01) * (g * g)
                self.weights[k][rows] -= np.float32(rate) * m / (np.sqrt(v / np.float32(1 - 0.99 ** steps)) + np.float32(1e-4))

    def packed(self) -> np.ndarray:
        """All weights as one vector."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, vector: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = np.split(vector.astype(np.float32), ends)
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts)}

    def _window(self, symbols: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        """Gradients of one window, the symbols that those of the inputs are for, and the last state."""
        gradients: dict = {}
        kept, states = [], np.empty((len(symbols) - 1, *h.shape), dtype=np.float32)
        for t, x in enumerate(symbols[:-1]):
            h = h * (x != 0)[:, None]  # a new document begins
            after, *parts = self.step(x, h)
            kept.append((x, h, *parts))
            states[t] = h = after
        _, by_state = self.log_probabilities(states.reshape(-1, STATE), symbols[1:].ravel(), gradients)
        by_state = by_state.reshape(states.shape)
        back, recurrent = np.zeros_like(h), np.ascontiguousarray(self.weights["recurrent"].T)
        by_input = np.empty((len(states), len(h), 3 * STATE), dtype=np.float32)
        by_own = np.empty_like(by_input)
        for t in range(len(states) - 1, -1, -1):
            x, before, update, reset, new, own_new = kept[t]
            d = back + by_state[t]
            d_new = d * (1 - update) * (1 - new * new)
            by_input[t, :, :STATE] = d * (before - new) * update * (1 - update)
            by_input[t, :, STATE:2 * STATE] = d_new * own_new * reset * (1 - reset)
            by_input[t, :, 2 * STATE:] = d_new
            by_own[t, :, :2 * STATE] = by_input[t, :, :2 * STATE]
            by_own[t, :, 2 * STATE:] = d_new * reset
            back = (d * update + by_own[t] @ recurrent) * (x != 0)[:, None]
        befores = np.concatenate([k[1] for k in kept])
        gradients["recurrent"] = befores.T @ by_own.reshape(-1, 3 * STATE)
        inputs = symbols[:-1].ravel()
        order = np.argsort(inputs, kind="stable")
        starts = np.flatnonzero(np.diff(inputs[order], prepend=-1))
        gradients["inputs"] = np.add.reduceat(by_input.reshape(-1, 3 * STATE)[order], starts)
        return gradients, inputs[order[starts]], h

    def score(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, batch: int = 100_000) -> np.ndarray:
        """Log probability of every symbol of whole documents, which lie in
        ``symbols`` from ``starts``.  All documents advance together; states are
        carried on while the outputs of finished windows are worked out."""
        out = np.zeros(len(symbols))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # documents longer than t
        h, states, positions, held = np.zeros((len(starts), STATE), dtype=np.float32), [], [], 0
        for t, n in enumerate(active.tolist()):
            at = starts[:n] + t
            before = symbols[at - 1] if t else np.zeros(n, dtype=np.int64)
            h = self.step(before, h[:n])[0]
            states.append(h)
            positions.append(at)
            held += n
            if held >= batch or t == len(active) - 1:
                where = np.concatenate(positions)
                out[where] = self.log_probabilities(np.concatenate(states), symbols[where])
                states, positions, held = [], [], 0
        return out
