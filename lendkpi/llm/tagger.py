"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import string

import numpy as np

#: Letters and digits share a code per class, every ASCII mark has its own, and other characters count as letters.
_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, *string.punctuation, " ", "\n"]
CODES = np.zeros(129, dtype=np.int64)
for _number, _members in enumerate(_CLASSES, start=1):
    CODES[[ord(c) for c in _members]] = _number
CODES[128] = 1
N_CODES = len(_CLASSES) + 1


def codes(text: str) -> np.ndarray:
    """Character codes of a text; 0 stands for other controls and padding."""
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Tags windows of character codes; `fit` learns from tagged windows of one length."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.weights = {
            "in_f": draw.normal(0, scale, (N_CODES, 4 * hidden)),
            "in_b": draw.normal(0, scale, (N_CODES, 4 * hidden)),
            "re_f": draw.normal(0, scale, (hidden, 4 * hidden)),
            "re_b": draw.normal(0, scale, (hidden, 4 * hidden)),
            "out": draw.normal(0, scale, (2 * hidden, n_tags)),
            "bias": np.zeros(n_tags),
            "next": np.zeros((n_tags, n_tags)),
        }

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states of one direction, and what the backward pass needs."""
        h = c = np.zeros((len(x), self.hidden))
        states, kept = np.empty((*x.shape, self.hidden)), []
        for t in range(x.shape[1]):
            z = self.weights[f"in_{side}"][x[:, t]] + h @ self.weights[f"re_{side}"]
            gates = _sigmoid(z[:, : 3 * self.hidden])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * self.hidden :])
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((h, c, i, f, o, g, squashed))
            h, c = o * squashed, new
            states[:, t] = h
        return states, kept

    def _run_back(self, x: np.ndarray, side: str, d_states: np.ndarray, kept: list[tuple], grads: dict) -> None:
        recurrent = self.weights[f"re_{side}"]
        dh = dc = np.zeros((len(x), self.hidden))
        for t in reversed(range(x.shape[1])):
            h, c, i, f, o, g, squashed = kept[t]
            dh = dh + d_states[:, t]
            dc = dc + dh * o * (1 - squashed**2)
            parts = (dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2))
            dz = np.concatenate(parts, axis=1)
            np.add.at(grads[f"in_{side}"], x[:, t], dz)
            grads[f"re_{side}"] += h.T @ dz
            dh, dc = dz @ recurrent.T, dc * f

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of every character of each window, before transitions."""
        ahead, _ = self._run(x, "f")
        behind, _ = self._run(x[:, ::-1], "b")
        return np.concatenate((ahead, behind[:, ::-1]), axis=2) @ self.weights["out"] + self.weights["bias"]

    def _loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        (ahead, kept_f), (behind, kept_b) = self._run(x, "f"), self._run(x[:, ::-1], "b")
        states = np.concatenate((ahead, behind[:, ::-1]), axis=2)
        emit, step = states @ self.weights["out"] + self.weights["bias"], self.weights["next"]
        n, length, tags = emit.shape
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[:, 0] = emit[:, 0]
        for t in range(1, length):
            alpha[:, t] = emit[:, t] + _log_sum(alpha[:, t - 1, :, None] + step, 1)
        for t in reversed(range(length - 1)):
            beta[:, t] = _log_sum(step + (emit[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = _log_sum(alpha[:, -1], 1)
        d_emit = np.exp(alpha + beta - total[:, None, None])
        pairs = alpha[:, :-1, :, None] + step + (emit + beta)[:, 1:, None, :] - total[:, None, None, None]
        grads["next"] = np.exp(pairs).sum((0, 1))
        np.subtract.at(grads["next"], (y[:, :-1], y[:, 1:]), 1)
        rows, places = np.indices(y.shape)
        path = emit[rows, places, y].sum(1) + step[y[:, :-1], y[:, 1:]].sum(1)
        d_emit[rows, places, y] -= 1
        grads["bias"] = d_emit.sum((0, 1))
        grads["out"] = np.einsum("nth,ntk->hk", states, d_emit)
        d_states = d_emit @ self.weights["out"].T
        self._run_back(x, "f", d_states[:, :, : self.hidden], kept_f, grads)
        self._run_back(x[:, ::-1], "b", d_states[:, ::-1, self.hidden :], kept_b, grads)
        return float((total - path).mean()), {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 96, rate: float = 0.02, seed: int = 0) -> float:
        """Adam on random batches; returns the last loss."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        loss = 0.0
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), min(batch, len(x)))
            loss, grads = self._loss(x[rows], y[rows])
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                size = rate * (1 - 0.9 * step / steps)
                self.weights[k] -= size * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return loss

    def best_path(self, emit: np.ndarray) -> np.ndarray:
        """The most likely tags of one sequence of scores (Viterbi)."""
        step = self.weights["next"]
        back = np.zeros(emit.shape, dtype=np.uint8)
        best = emit[0].astype(float)
        for t in range(1, len(emit)):
            options = best[:, None] + step
            back[t] = options.argmax(0)
            best = options.max(0) + emit[t]
        path = np.empty(len(emit), dtype=np.int8)
        path[-1] = best.argmax()
        for t in range(len(emit) - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path
