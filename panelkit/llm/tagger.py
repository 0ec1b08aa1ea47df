"""A tagger for characters: a bidirectional LSTM whose labels are chosen by a CRF, in numpy.

A text is a row of numbers below 256, one per character: its code, or for characters
beyond ASCII the first byte of their UTF-8 form.  Label 0 means outside of any span.
All arrays keep characters of different windows side by side in their last axis.
"""

from __future__ import annotations

import numpy as np

#: Characters that two neighbouring windows share on either side of the border between them.
MARGIN = 32
WINDOW = 512
#: Windows that are read side by side.
WINDOWS_AT_ONCE = 512


def _gates(z: np.ndarray, units: int) -> tuple[np.ndarray, ...]:
    """Input, forget and output gate, between 0 and 1, and the new content, between -1 and 1."""
    np.tanh(z, out=z)
    z[: 3 * units] += 1
    z[: 3 * units] *= 0.5
    return z[:units], z[units : 2 * units], z[2 * units : 3 * units], z[3 * units :]


class Tagger:
    """Weights of the network; `fit` trains them and `tag` labels a text of any length."""

    def __init__(self, labels: int, units: int = 12, width: int = 8, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.labels, self.units, self.width = labels, units, width
        rows = units + width + 1
        self.weights = {"letters": random.normal(0, 0.5, (width, 256)), "steps": np.zeros((labels, labels)),
                        "bias": np.zeros((labels, 1))}
        for way in ("forward", "backward"):
            self.weights[way] = random.normal(0, rows**-0.5, (4 * units, rows))
            self.weights[way][units : 2 * units, -1] = 1.0  # remember at first
            self.weights[f"{way}_out"] = random.normal(0, units**-0.5, (labels, units))
        self.weights = {name: values.astype(np.float32) for name, values in self.weights.items()}

    def _read(self, codes: np.ndarray, way: str, scores: np.ndarray, kept: list | None = None) -> None:
        """Add one direction's part to the label scores of every character."""
        weights, out, letters = self.weights[way], self.weights[f"{way}_out"], self.weights["letters"]
        units, count = self.units, codes.shape[1]
        state = np.ones((weights.shape[1], count), np.float32)
        state[:units] = 0
        memory = np.zeros((units, count), np.float32)
        space = np.empty((4 * units, count), np.float32)
        for t in range(len(codes)) if way == "forward" else range(len(codes) - 1, -1, -1):
            np.take(letters, codes[t], axis=1, out=state[units:-1], mode="clip")
            gates = _gates(np.matmul(weights, state, out=space if kept is None else None), units)
            if kept is not None:
                kept.append((t, state.copy(), memory.copy(), gates))
            memory *= gates[1]
            memory += gates[0] * gates[3]
            shown = np.tanh(memory)
            np.multiply(gates[2], shown, out=state[:units])
            scores[t] += out @ state[:units]
            if kept is not None:
                kept[-1] += (state[:units].copy(), shown)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores (characters, labels, windows) of windows (characters, windows)."""
        scores = np.empty((len(codes), self.labels, codes.shape[1]), np.float32)
        scores[:] = self.weights["bias"]
        self._read(codes, "forward", scores)
        self._read(codes, "backward", scores)
        return scores

    def _best_labels(self, scores: np.ndarray) -> np.ndarray:
        """The most probable row of labels for each window."""
        steps = self.weights["steps"]
        inner, enter, leave = steps[1:, 1:].max(), steps[0, 1:].max(), steps[1:, 0].max()
        # A window has only outside labels if no character makes up for leaving them.
        gain = max(inner - steps[0, 0], enter - steps[0, 0], leave - steps[0, 0], enter + leave - 2 * steps[0, 0])
        open_windows = np.flatnonzero(((scores[:, 1:].max(axis=1) - scores[:, 0]).max(axis=0) + gain) > 0)
        labels = np.zeros((len(scores), scores.shape[2]), np.uint8)
        if len(open_windows):
            scores = scores[:, :, open_windows]
            best, back = scores[0], np.zeros(scores.shape, np.uint8)
            for t in range(1, len(scores)):
                reached = best[:, None] + steps[:, :, None]
                back[t] = reached.argmax(axis=0)
                best = reached.max(axis=0) + scores[t]
            label = best.argmax(axis=0)
            for t in range(len(scores) - 1, -1, -1):
                labels[t, open_windows] = label
                label = back[t, label, np.arange(len(label))]
        return labels

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """One label per character of a text, however long.

        Windows overlap, and each character takes its label from the window in which
        it stands farther from the ends, so a span may run across any number of them.
        """
        step = WINDOW - 2 * MARGIN
        count = -(-len(codes) // step)
        padded = np.full(count * step + 2 * MARGIN, 10, np.uint8)
        padded[MARGIN : MARGIN + len(codes)] = codes
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]
        labels = [self._best_labels(self.scores(windows[begin : begin + WINDOWS_AT_ONCE].T.copy()))[MARGIN:-MARGIN].T.ravel()
                  for begin in range(0, count, WINDOWS_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.uint8), *labels])[: len(codes)]

    def _crf_gradients(self, scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true labels, and steps between labels, for windows with known labels."""
        steps = self.weights["steps"]
        length, _, count = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        total = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        for t in range(1, length):
            ahead[t] = total(ahead[t - 1][:, None] + steps[:, :, None], 0) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = total(steps[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
        whole = total(ahead[-1], 0)
        expected = np.exp(ahead + behind - whole)
        np.put_along_axis(expected, labels[:, None], np.take_along_axis(expected, labels[:, None], 1) - 1, 1)
        between = np.exp(ahead[:-1, :, None] + steps[None, :, :, None] + (scores + behind)[1:, None] - whole).sum((0, 3))
        np.subtract.at(between, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        return expected / count, between / count

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        scores = np.empty((len(codes), self.labels, codes.shape[1]), np.float32)
        scores[:] = self.weights["bias"]
        kept: dict[str, list] = {"forward": [], "backward": []}
        for way, steps in kept.items():
            self._read(codes, way, scores, steps)
        wrong, between = self._crf_gradients(scores, labels)
        found = {name: np.zeros_like(values) for name, values in self.weights.items()}
        found["steps"] += between
        found["bias"] += wrong.sum((0, 2))[:, None]
        units = self.units
        for way, steps in kept.items():
            weights, out = self.weights[way], self.weights[f"{way}_out"]
            later, later_memory = np.zeros((2, units, codes.shape[1]), np.float32)
            for t, state, memory, (enter, keep, show, new), output, shown in reversed(steps):
                found[f"{way}_out"] += wrong[t] @ output.T
                by_output = out.T @ wrong[t] + later
                by_memory = later_memory + by_output * show * (1 - shown**2)
                # A gate is (1 + tanh) / 2, so its slope is 2 * gate * (1 - gate).
                by_input = np.concatenate([
                    by_memory * new * 2 * enter * (1 - enter), by_memory * memory * 2 * keep * (1 - keep),
                    by_output * shown * 2 * show * (1 - show), by_memory * enter * (1 - new**2)])
                found[way] += by_input @ state.T
                by_state = weights.T @ by_input
                np.add.at(found["letters"].T, codes[t], by_state[units:-1].T)
                later, later_memory = by_state[:units], by_memory * keep
        return found

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 7, batch: int = 192, rate: float = 0.015) -> None:
        """Train on windows (windows, characters) with known labels, by gradient descent with moments."""
        random = np.random.default_rng(3)
        slope = {name: np.zeros_like(values) for name, values in self.weights.items()}
        spread = {name: np.zeros_like(values) for name, values in self.weights.items()}
        total, done = rounds * -(-len(codes) // batch), 0
        for _ in range(rounds):
            order = random.permutation(len(codes))
            for begin in range(0, len(order), batch):
                rows = order[begin : begin + batch]
                found = self._gradients(codes[rows].T.copy(), labels[rows].T.astype(np.int64))
                done += 1
                size = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((g**2).sum()) for g in found.values()))))
                for name, values in self.weights.items():
                    slope[name] += 0.1 * (size * found[name] - slope[name])
                    spread[name] += 0.01 * ((size * found[name]) ** 2 - spread[name])
                    step = slope[name] / (1 - 0.9**done) / (np.sqrt(spread[name] / (1 - 0.99**done)) + 1e-8)
                    values -= rate * (1 - 0.9 * done / total) * step
