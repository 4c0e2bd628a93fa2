"""A small character tagger: bidirectional LSTM with a conditional random field, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a code of their own: printable ASCII; all others share one.
CODES = 96
EMBEDDING, HIDDEN = 12, 20


def codes_of(text: str) -> np.ndarray:
    """One small number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 31, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """``p`` holds the parameters; arrays run over (time, window, feature)."""

    p: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, tags: int, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        p = {"embedding": rng.normal(0, 0.3, (CODES, EMBEDDING))}
        for side in "fb":
            p[f"w_{side}"] = rng.normal(0, 0.2, (EMBEDDING + HIDDEN, 4 * HIDDEN))
            p[f"b_{side}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
        p["out"] = rng.normal(0, 0.2, (2 * HIDDEN, tags))
        p["out_b"] = np.zeros(tags)
        p["moves"] = np.zeros((tags, tags))
        return cls({name: value.astype(np.float32) for name, value in p.items()})

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        w, b = self.p[f"w_{side}"], self.p[f"b_{side}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, out = [], np.empty((*x.shape[:2], HIDDEN), np.float32)
        inputs = x @ w[:EMBEDDING] + b
        for t in range(len(x)):
            gates = inputs[t] + h @ w[EMBEDDING:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            states.append((i, f, o, g, c, *before))
            out[t] = h
        return out, states

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores, (time, window, tag), of character codes (time, window)."""
        return self._forward(codes)[0]

    def _forward(self, codes: np.ndarray) -> tuple:
        x = self.p["embedding"][codes]
        ahead, states_f = self._lstm(x, "f")
        back, states_b = self._lstm(x[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.p["out"] + self.p["out_b"], both, x, states_f, states_b

    def _lstm_back(self, x: np.ndarray, states: list, slope: np.ndarray, side: str, g: dict) -> np.ndarray:
        w = self.p[f"w_{side}"]
        to_x, dw, db = np.empty_like(x), np.zeros_like(w), np.zeros(4 * HIDDEN, np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, c, h_before, c_before = states[t]
            dh = dh + slope[t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate([
                dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o),
                dc * i * (1 - new**2),
            ], axis=1)
            dw[:EMBEDDING] += x[t].T @ gates
            dw[EMBEDDING:] += h_before.T @ gates
            db += gates.sum(axis=0)
            to_x[t] = gates @ w[:EMBEDDING].T
            dh, dc = gates @ w[EMBEDDING:].T, dc * f
        g[f"w_{side}"], g[f"b_{side}"] = dw, db
        return to_x

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss (negative log-likelihood a character) and its gradient."""
        scores, both, x, states_f, states_b = self._forward(codes)
        moves = self.p["moves"]
        steps, windows, _ = scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _logsumexp(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _logsumexp(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _logsumexp(alpha[-1], 1)
        at = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(
            alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        place = np.arange(steps)[:, None], np.arange(windows)[None, :]
        path = scores[(*place, tags)].sum(axis=0) + moves[tags[:-1], tags[1:]].sum(axis=0)
        at[(*place, tags)] -= 1
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        at /= steps * windows
        g = {"moves": pairs / (steps * windows), "out_b": at.sum(axis=(0, 1))}
        g["out"] = np.einsum("twh,twk->hk", both, at)
        slope = (at @ self.p["out"].T).astype(np.float32)
        to_x = self._lstm_back(x, states_f, slope[:, :, :HIDDEN], "f", g)
        to_x += self._lstm_back(x[::-1], states_b, slope[::-1, :, HIDDEN:], "b", g)[::-1]
        g["embedding"] = np.zeros_like(self.p["embedding"])
        np.add.at(g["embedding"], codes, to_x)
        return float((total - path).mean() / steps), g

    def best_path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi tags, (time, window); positions from a window's length on are tag 0."""
        steps, windows, _ = scores.shape
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, steps):
            reached = best[:, :, None] + self.p["moves"]
            came[t] = reached.argmax(axis=1)
            best = np.where((t < lengths)[:, None], reached.max(axis=1) + scores[t], best)
        tags = np.zeros((steps, windows), np.int8)
        now = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            inside = t < lengths
            tags[t] = np.where(inside, now, 0)
            now = np.where(inside, came[t][np.arange(windows), now], now)
        return tags


def fit(codes: np.ndarray, tags: np.ndarray, n_tags: int, steps: int, batch: int = 48,
        rate: float = 0.01, seed: int = 5) -> Tagger:
    """Trains on windows (window, time) of codes and tags by Adam."""
    tagger, rng = Tagger.fresh(n_tags, seed), np.random.default_rng(seed)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in tagger.p.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, len(codes), batch)
        _, slopes = tagger.slopes(codes[some].T, tags[some].T)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, g in slopes.items():
            m, v = moments[name]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            tagger.p[name] -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(
                np.float32)
    return tagger
