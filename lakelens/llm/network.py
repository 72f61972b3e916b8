"""A bidirectional gated recurrent network over bytes, in numpy.

Two recurrent passes, one from each side, read a word byte by byte; at every byte
their states together give the probabilities of the classes. Training follows the
gradient back through all bytes of a word."""

from __future__ import annotations

import numpy as np

UNITS = 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class ByteNetwork:
    """``weights``: per direction a row of gate inputs for every byte and the
    recurrent matrix, then the output matrix and its offsets."""

    def __init__(self, classes: int, seed: int = 3):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.25, shape).astype(np.float32)

        self.weights = {f"{kind}{side}": start(n, 3 * UNITS) for side in "fb" for kind, n in (("in", 256), ("re", UNITS))}
        self.weights |= {"out": start(2 * UNITS, classes), "offset": np.zeros(classes, np.float32)}

    def _pass(self, codes: np.ndarray, side: str, learning: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte, [length, words, units], and, when learning, what the way back needs."""
        inputs, recurrent = self.weights[f"in{side}"], self.weights[f"re{side}"]
        length, n = codes.shape
        state, states, kept = np.zeros((n, UNITS), np.float32), np.empty((length, n, UNITS), np.float32), []
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            given, past = inputs[codes[t]], state @ recurrent
            gates = sigmoid(given[:, :2 * UNITS] + past[:, :2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS:] + reset * past[:, 2 * UNITS:])
            if learning:
                kept.append((t, state, keep, reset, new, past[:, 2 * UNITS:]))
            state = new + keep * (state - new)
            states[t] = state
        return states, kept

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Class probabilities at every byte of equally long words, [length, words, classes]."""
        states = np.concatenate([self._pass(codes, side)[0] for side in "fb"], 2)
        return softmax(states @ self.weights["out"] + self.weights["offset"])

    def gradient(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy to each word's target distribution."""
        passes = {side: self._pass(codes, side, learning=True) for side in "fb"}
        states = np.concatenate([passes[side][0] for side in "fb"], 2)
        error = (softmax(states @ self.weights["out"] + self.weights["offset"]) - target) / codes.size
        grad = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "offset": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        for side, place in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
            recurrent = self.weights[f"re{side}"]
            d_in, d_re = np.zeros_like(self.weights[f"in{side}"]), np.zeros_like(recurrent)
            carried = np.zeros_like(passes[side][0][0])
            for t, before, keep, reset, new, past in reversed(passes[side][1]):
                d_state = carried + back[t][:, place]
                d_new = d_state * (1 - keep) * (1 - new * new)
                d_keep = d_state * (before - new) * keep * (1 - keep)
                d_reset = d_new * past * reset * (1 - reset)
                np.add.at(d_in, codes[t], np.concatenate([d_keep, d_reset, d_new], 1))
                d_past = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                d_re += before.T @ d_past
                carried = d_state * keep + d_past @ recurrent.T
            grad |= {f"in{side}": d_in, f"re{side}": d_re}
        return grad

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray]], rounds: int = 4, rate: float = 0.01) -> None:
        """Adam over batches of (byte codes [length, words], targets [words, classes])."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread, step, rng = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0, np.random.default_rng(5)
        for _ in range(rounds):
            for i in rng.permutation(len(batches)):
                step += 1
                for k, g in self.gradient(*batches[i]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
