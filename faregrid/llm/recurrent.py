"""A gated recurrent language model in numpy.

The next word's probability is its class's probability times its own within the
class, so a step computes a few dozen numbers instead of one per word.  Texts
run side by side in lanes; a lane that ends a text starts the next one with a
fresh state.  State is carried from window to window, so a text's likelihood is
that of the whole text; gradients are cut at the start of a window.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16


def word_classes(counts: np.ndarray, classes: int = 64) -> np.ndarray:
    """Class of each word (most frequent first), by equal shares of the square
    roots of the counts."""
    mass = np.cumsum(np.sqrt(counts))
    return np.unique(np.minimum((mass - np.sqrt(counts) / 2) / mass[-1] * classes, classes - 1).astype(np.int64), return_inverse=True)[1]


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts into up to ``most`` lanes of about equal length.  Returns word
    numbers and text numbers by step and lane, -1 where a lane has ended."""
    lengths = np.array([len(t) for t in texts])
    n = int(max(1, min(most, lengths.sum() // max(lengths.max(), 1))))
    ends, placed = [(0, lane) for lane in range(n)], []
    for t in np.argsort(-lengths, kind="stable"):
        end, lane = heapq.heappop(ends)
        placed.append((t, lane, end))
        heapq.heappush(ends, (end + int(lengths[t]), lane))
    words = np.full((max(e for e, _ in ends), n), -1, np.int32)
    which = np.full(words.shape, -1, np.int32)
    for t, lane, start in placed:
        words[start : start + lengths[t], lane] = texts[t]
        which[start : start + lengths[t], lane] = t
    return words, which


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class RecurrentModel:
    """``counts`` are those of the model's words, most frequent first; the word
    numbered ``end`` closes each text."""

    def __init__(self, counts: np.ndarray, end: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.end, self.klass = end, word_classes(counts)
        self.first = np.searchsorted(self.klass, np.arange(self.klass[-1] + 2))
        per_class = np.add.reduceat(counts, self.first[:-1]).astype(np.float64)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        # Biases start at the word frequencies, so training only has to learn
        # what the context adds.
        self.weights = {
            "into": small(len(counts), 3 * HIDDEN),
            "gates": small(HIDDEN, 2 * HIDDEN),
            "new": small(HIDDEN, HIDDEN),
            "class": small(HIDDEN, len(per_class)) * 0,
            "class_bias": np.log(per_class / per_class.sum()).astype(np.float32),
            "word": small(len(counts), HIDDEN) * 0,
            "word_bias": np.log(counts / per_class[self.klass]).astype(np.float32),
        }
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}

    def vector(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def set_vector(self, vector: np.ndarray) -> None:
        at = 0
        for k, v in self.weights.items():
            self.weights[k] = vector[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def _window(self, before: np.ndarray, fresh: np.ndarray, state: np.ndarray):
        """States after each step, and what the backward pass needs."""
        w, steps = self.weights, []
        into = w["into"][before]
        states = np.empty((*before.shape, HIDDEN), np.float32)
        for t in range(len(before)):
            if fresh[t].any():
                state = state * ~fresh[t][:, None]
            gates = _sigmoid(into[t, :, : 2 * HIDDEN] + state @ w["gates"])
            keep, reset = gates[:, :HIDDEN].copy(), gates[:, HIDDEN:].copy()  # in one piece each: quicker from here on
            recalled = state @ w["new"]
            new = np.tanh(into[t, :, 2 * HIDDEN :] + reset * recalled)
            steps.append((state, keep, reset, recalled, new))
            state = new + keep * (state - new)
            states[t] = state
        return states, steps

    def _output(self, states: np.ndarray, target: np.ndarray, gradients: dict | None = None):
        """Natural log probability of each target; with ``gradients``, also the
        gradient by state, and those of the output weights are added."""
        w, klass = self.weights, self.klass[target]
        rows = np.arange(len(target))
        logits = states @ w["class"] + w["class_bias"]
        logits -= logits.max(1, keepdims=True)
        p = np.exp(logits)
        total = p.sum(1, keepdims=True)
        found = logits[rows, klass] - np.log(total[:, 0])
        back = None
        if gradients is not None:
            p /= -total
            p[rows, klass] += 1
            gradients["class"], gradients["class_bias"] = states.T @ p, p.sum(0)
            back = p @ w["class"].T
            gradients["word"], gradients["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        # Sorted by class, so that each class works on one piece of every array.
        order = np.argsort(klass, kind="stable")
        bounds = np.searchsorted(klass[order], np.arange(len(self.first)))
        states, target = states[order], target[order]
        in_class = np.zeros(len(order), np.float32)
        by_state = None if gradients is None else np.zeros_like(states)
        for c in range(len(self.first) - 1):
            some = slice(bounds[c], bounds[c + 1])
            words = slice(self.first[c], self.first[c + 1])
            if some.start == some.stop or words.stop - words.start == 1:
                continue
            s, at = states[some], (rows[: some.stop - some.start], target[some] - words.start)
            p = s @ w["word"][words].T
            p += w["word_bias"][words]
            p -= p.max(1, keepdims=True)
            chosen = p[at]
            np.exp(p, out=p)
            total = p.sum(1, keepdims=True)
            in_class[some] = chosen - np.log(total[:, 0])
            if gradients is not None:
                p /= -total
                p[at] += 1
                gradients["word"][words], gradients["word_bias"][words] = p.T @ s, p.sum(0)
                np.matmul(p, w["word"][words], out=by_state[some])
        found[order] += in_class
        if gradients is not None:
            back[order] += by_state
        return found, back

    def _windows(self, words: np.ndarray, which: np.ndarray, steps: int):
        """Windows of ``(words before, targets, lane starts a text, text)``."""
        fresh = np.ones(which.shape, bool)
        fresh[1:] = which[1:] != which[:-1]
        before = np.full(words.shape, self.end, np.int32)
        before[1:] = np.where(fresh[1:], self.end, words[:-1])
        before[before < 0] = self.end
        for t in range(0, len(words), steps):
            yield before[t : t + steps], words[t : t + steps], fresh[t : t + steps], which[t : t + steps]

    def score(self, texts: list[np.ndarray], most: int = 256, steps: int = 64) -> np.ndarray:
        """Natural log probability of each whole text."""
        total = np.zeros(len(texts))
        if not len(texts):
            return total
        words, which = lanes(texts, most)
        state = np.zeros((words.shape[1], HIDDEN), np.float32)
        for before, target, fresh, text in self._windows(words, which, steps):
            states, _ = self._window(before, fresh, state)
            state = states[-1]
            real = target >= 0
            found, _ = self._output(states[real], target[real])
            total += np.bincount(text[real], found, len(texts))
        return total

    def train(self, texts: list[np.ndarray], rate: float = 0.05, most: int = 256, steps: int = 16) -> None:
        """One pass over the texts by truncated backpropagation and AdaGrad."""
        words, which = lanes(texts, most)
        state = np.zeros((words.shape[1], HIDDEN), np.float32)
        for before, target, fresh, _ in self._windows(words, which, steps):
            states, cache = self._window(before, fresh, state)
            state = states[-1]
            real = target >= 0
            g: dict[str, np.ndarray] = {}
            back = np.zeros_like(states)
            back[real] = self._output(states[real], target[real], g)[1]
            self._through_time(before, fresh, cache, back, g)
            read = g.pop("read")
            for k, v in g.items():
                some = read if k == "into" else slice(None)  # words that were not read stay as they are
                v /= np.count_nonzero(real)
                squares = self.squares[k][some] + v * v
                self.squares[k][some] = squares
                v *= rate
                v /= np.sqrt(squares, out=squares)
                self.weights[k][some] += v

    def _through_time(self, before, fresh, cache, back, g) -> None:
        w = self.weights
        into = np.empty((*before.shape, 3 * HIDDEN), np.float32)
        g["gates"], g["new"] = np.zeros_like(w["gates"]), np.zeros_like(w["new"])
        carried = np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            state, keep, reset, recalled, new = cache[t]
            d = back[t] + carried
            forget = 1 - keep
            d_new = d * forget * (1 - new * new)
            d_recalled = d_new * reset
            into[t, :, :HIDDEN] = d * (state - new) * keep * forget
            into[t, :, HIDDEN : 2 * HIDDEN] = d_new * recalled * reset * (1 - reset)
            into[t, :, 2 * HIDDEN :] = d_new
            d_gates = into[t, :, : 2 * HIDDEN]
            g["gates"] += state.T @ d_gates
            g["new"] += state.T @ d_recalled
            carried = d * keep + d_gates @ w["gates"].T + d_recalled @ w["new"].T
            if fresh[t].any():
                carried *= ~fresh[t][:, None]
        flat, words = into.reshape(-1, 3 * HIDDEN), before.ravel()
        order = np.argsort(words, kind="stable")
        g["read"], start = np.unique(words[order], return_index=True)
        g["into"] = np.add.reduceat(flat[order], start)
