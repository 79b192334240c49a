"""A character tagger in numpy: a bidirectional LSTM whose outputs score the tags of a linear-chain CRF.

All functions work on batches of equally long character windows.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 128
EMBEDDING = 12
HIDDEN = 24

Weights = dict[str, np.ndarray]


def character_codes(text: str) -> np.ndarray:
    """ASCII characters as they are; all others share one code."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where(codes < CHARACTERS - 1, codes, CHARACTERS - 1)


def new_weights(tags: int, seed: int = 0) -> Weights:
    draw = np.random.default_rng(seed)
    shapes = {"letters": (CHARACTERS, EMBEDDING), "out": (2 * HIDDEN, tags), "steps": (tags, tags)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (EMBEDDING, 4 * HIDDEN), f"{way}_own": (HIDDEN, 4 * HIDDEN), f"{way}_bias": (1, 4 * HIDDEN)}
    weights = {name: draw.normal(0, 1 / np.sqrt(shape[0] if name != "letters" else 4), shape) for name, shape in shapes.items()}
    for way in ("ahead", "back"):
        weights[f"{way}_bias"][:] = 0
        weights[f"{way}_bias"][0, HIDDEN : 2 * HIDDEN] = 1  # remember at first
    weights["steps"] *= 0.1
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(x: np.ndarray, weights: Weights, way: str):
    """States for each place (time first), and what the gradient needs."""
    own = weights[f"{way}_own"]
    given = x @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    length, count = x.shape[:2]
    states = np.zeros((length + 1, count, HIDDEN), x.dtype)
    cells = np.zeros_like(states)
    gates = np.empty((length, count, 4 * HIDDEN), x.dtype)
    for t in range(length):
        z = given[t] + states[t] @ own
        gates[t, :, : 3 * HIDDEN] = _sigmoid(z[:, : 3 * HIDDEN])
        gates[t, :, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
        i, f, o, g = np.split(gates[t], 4, 1)
        cells[t + 1] = f * cells[t] + i * g
        states[t + 1] = o * np.tanh(cells[t + 1])
    return states, cells, gates


def _lstm_gradient(x, weights, way, run, wanted, gradient):
    """Add the gradient of the weights; return that of the input."""
    states, cells, gates = run
    own = weights[f"{way}_own"]
    inner = np.empty_like(gates)
    state, cell = np.zeros_like(states[0]), np.zeros_like(cells[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g = np.split(gates[t], 4, 1)
        now = np.tanh(cells[t + 1])
        state = state + wanted[t]
        cell = cell + state * o * (1 - now**2)
        inner[t] = np.concatenate(
            [cell * g * i * (1 - i), cell * cells[t] * f * (1 - f), state * now * o * (1 - o), cell * i * (1 - g**2)], 1
        )
        state, cell = inner[t] @ own.T, cell * f
    flat = inner.reshape(-1, inner.shape[2])
    gradient[f"{way}_in"] = x.reshape(-1, x.shape[2]).T @ flat
    gradient[f"{way}_own"] = states[:-1].reshape(-1, HIDDEN).T @ flat
    gradient[f"{way}_bias"] = flat.sum(0, keepdims=True)
    return inner @ weights[f"{way}_in"].T


def _run(codes: np.ndarray, weights: Weights):
    x = weights["letters"][codes.T]
    ahead, back = _lstm(x, weights, "ahead"), _lstm(x[::-1], weights, "back")
    both = np.concatenate([ahead[0][1:], back[0][:0:-1]], 2)
    return x, ahead, back, both, both @ weights["out"]


def scores(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """Tag scores for each place (time first) of windows ``codes``, a row each."""
    return _run(codes, weights)[4]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def loss_and_gradient(codes: np.ndarray, tags: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """The mean negative log-likelihood of the tag sequences, and its gradient."""
    x, ahead, back, both, given = _run(codes, weights)
    length, count, kinds = given.shape
    steps, want = weights["steps"], tags.T
    before = np.empty_like(given)
    after = np.zeros_like(given)
    before[0] = given[0]
    for t in range(1, length):
        before[t] = given[t] + _log_sum(before[t - 1][:, :, None] + steps, 1)
    for t in range(length - 2, -1, -1):
        after[t] = _log_sum(steps + (given[t + 1] + after[t + 1])[:, None, :], 2)
    total = _log_sum(before[-1], 1)
    one = np.arange(count)
    reached = given[np.arange(length)[:, None], one, want].sum(0) + steps[want[:-1], want[1:]].sum(0)
    share = np.exp(before + after - total[:, None])
    share[np.arange(length)[:, None], one, want] -= 1
    share /= count
    pairs = before[:-1, :, :, None] + steps + (given[1:] + after[1:])[:, :, None, :] - total[:, None, None]
    gradient = {"steps": np.exp(pairs).sum((0, 1))}
    np.subtract.at(gradient["steps"], (want[:-1], want[1:]), 1)
    gradient["steps"] /= count
    gradient["out"] = both.reshape(-1, 2 * HIDDEN).T @ share.reshape(-1, kinds)
    wanted = share @ weights["out"].T
    inner = _lstm_gradient(x, weights, "ahead", ahead, wanted[:, :, :HIDDEN], gradient)
    inner = inner + _lstm_gradient(x[::-1], weights, "back", back, wanted[::-1, :, HIDDEN:], gradient)[::-1]
    gradient["letters"] = np.zeros_like(weights["letters"])
    np.add.at(gradient["letters"], codes.T, inner)
    return float((total - reached).mean()), gradient


def train(codes: np.ndarray, tags: np.ndarray, kinds: int, rounds: int, batch: int = 32, rate: float = 0.02, seed: int = 0) -> Weights:
    """Fit a tagger to labelled windows with Adam."""
    draw = np.random.default_rng(seed)
    weights = {k: w.astype(np.float32) for k, w in new_weights(kinds, seed).items()}
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    step, last = 0, rounds * -(-len(codes) // batch)
    for _ in range(rounds):
        order = draw.permutation(len(codes))
        for start in range(0, len(codes), batch):
            rows = order[start : start + batch]
            _, gradient = loss_and_gradient(codes[rows], tags[rows], weights)
            size = np.sqrt(sum((g**2).sum() for g in gradient.values()))
            step += 1
            for k, g in gradient.items():
                g = g * min(1, 5 / size)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                pace = rate * (1 - 0.9 * step / last) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return weights


def decode(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """The most likely tags of each window, a row each."""
    given = scores(codes, weights)
    best, came = given[0], []
    for now in given[1:]:
        paths = best[:, :, None] + weights["steps"]
        came.append(paths.argmax(1))
        best = paths.max(1) + now
    tags = [best.argmax(1)]
    for origin in reversed(came):
        tags.append(origin[np.arange(len(codes)), tags[-1]])
    return np.array(tags[::-1]).T
