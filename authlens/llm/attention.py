"""A small causal language model: one attention head over symbol embeddings, in numpy.

Symbols belong to classes.  The next symbol's class is read from the last
symbol's embedding plus what it attends to among itself and the ``reach - 1``
symbols before it, where nearness adds a learned bias; which symbol of the class
it is follows from the last symbol alone.  So the parts that depend on single
symbols are tabulated once, and texts are scored in overlapping windows: each
scores its own symbols and takes the ones before them as context only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, HEAD = 48, 16
WINDOW = 32  # symbols that a window scores
ROWS = 32  # windows scored at once


def _band(queries: int, keys: int, near: np.ndarray) -> np.ndarray:
    """Bias of each key for each query, the last ``queries`` of ``keys`` positions; far and later ones never count."""
    back = np.arange(keys - queries, keys)[:, None] - np.arange(keys)
    return np.where((back >= 0) & (back < len(near)), near[np.clip(back, 0, len(near) - 1)], np.float32(-1e9))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _less_goal(share: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-loss by the logits behind ``share``."""
    share.reshape(-1, share.shape[-1])[np.arange(goal.size), goal.ravel()] -= 1
    return share / goal.size


def _gradients(w: dict, kind: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean log-loss of symbols ``y`` that follow ``x`` (both window x place); ``kind``: their classes."""
    e = w["embed"][x]
    q, k, v = (e @ w[name] for name in ("query", "key", "value"))
    share = _softmax(q @ k.swapaxes(1, 2) + _band(x.shape[1], x.shape[1], w["near"]))
    seen = share @ v
    h = e + seen @ w["out"]
    d = _less_goal(_softmax(h @ w["read"] + w["bias"]), kind[y])
    member = e @ w["member"] + w["usual"]
    member[kind[y][:, :, None] != kind] = -1e9
    member = _less_goal(_softmax(member), y)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    dh = d @ w["read"].T
    dseen = dh @ w["out"].T
    dshare = dseen @ v.swapaxes(1, 2)
    dscore = share * (dshare - (dshare * share).sum(axis=-1, keepdims=True))
    dq, dk, dv = dscore @ k, dscore.swapaxes(1, 2) @ q, share.swapaxes(1, 2) @ dseen
    de = dh + member @ w["member"].T + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    embed = np.zeros_like(w["embed"])
    np.add.at(embed, x.ravel(), flat(de))
    total = dscore.sum(axis=0)
    return {
        "embed": embed,
        "query": flat(e).T @ flat(dq),
        "key": flat(e).T @ flat(dk),
        "value": flat(e).T @ flat(dv),
        "out": flat(seen).T @ flat(dh),
        "read": flat(h).T @ flat(d),
        "bias": flat(d).sum(axis=0),
        "member": flat(e).T @ flat(member),
        "usual": flat(member).sum(axis=0),
        "near": np.array([np.trace(total, -i) for i in range(len(w["near"]))], np.float32),
    }


def classes(windows: np.ndarray, size: int, count: int) -> np.ndarray:
    """Class of each of ``size`` symbols, which are in order of frequency.

    The first ones have a class each.  The others are put in order by the
    direction in which their neighbours in ``windows`` differ most, and cut into
    classes of equal size.
    """
    single = min(count // 2, size)
    kind, more = np.arange(size), size - single
    beside = np.zeros((size, 2 * size), np.float32)
    np.add.at(beside, (windows[:, :-1].ravel(), windows[:, 1:].ravel()), 1)
    np.add.at(beside, (windows[:, 1:].ravel(), size + windows[:, :-1].ravel()), 1)
    beside = np.sqrt(beside / np.maximum(beside.sum(axis=1, keepdims=True), 1))
    order = np.argsort(np.linalg.svd(beside - beside.mean(axis=0), full_matrices=False)[0][single:, 0], kind="stable")
    kind[single + order] = single + np.arange(more) * min(count - single, more) // max(more, 1)
    return kind


def fit(windows: np.ndarray, frequency: np.ndarray, kind: np.ndarray, reach: int, steps: int, batch: int = 32, rate: float = 0.01) -> dict:
    """Weights learned from ``windows`` of successive symbols.

    ``frequency`` of all symbols sets the first biases; ``kind`` is the class of each.
    """
    rng = np.random.default_rng(5)
    n, classes = len(frequency), kind.max() + 1
    shapes = {"embed": (n, WIDTH), "query": (WIDTH, HEAD), "key": (WIDTH, HEAD), "value": (WIDTH, HEAD), "out": (HEAD, WIDTH)}
    shapes |= {"read": (WIDTH, classes), "member": (WIDTH, n)}
    w = {name: (rng.standard_normal(s) * WIDTH**-0.5 * 0.5).astype(np.float32) for name, s in shapes.items()}
    w["bias"] = np.log(np.bincount(kind, weights=frequency) / frequency.sum()).astype(np.float32)
    w |= {"usual": np.log(frequency / frequency.sum()).astype(np.float32), "near": np.zeros(reach, np.float32)}
    mean, spread = ({name: np.zeros_like(a) for name, a in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(windows) else 0):
        some = windows[rng.integers(0, len(windows), batch)]
        pace = rate * min(1.0, step / 50, 1.05 - step / steps)
        for name, g in _gradients(w, kind, some[:, :-1], some[:, 1:]).items():
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g * g - spread[name])
            w[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return w


@dataclass
class Scorer:
    """Tables by symbol that scoring needs."""

    kind: np.ndarray  # class
    member: np.ndarray  # log-probability of each next symbol within its class
    direct: np.ndarray  # what the symbol alone says about the next class
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    read: np.ndarray  # what attended values say about the next class
    near: np.ndarray

    @classmethod
    def of(cls, w: dict, kind: np.ndarray) -> Scorer:
        member = w["embed"] @ w["member"] + w["usual"]
        for k in range(kind.max() + 1):
            own = member[:, kind == k]
            top = own.max(axis=1, keepdims=True)
            member[:, kind == k] = own - top - np.log(np.exp(own - top).sum(axis=1, keepdims=True))
        direct = w["embed"] @ w["read"] + w["bias"]
        query, key, value = (w["embed"] @ w[name] for name in ("query", "key", "value"))
        near = w["near"] - w["near"].max() - (query @ key.T).max()  # no exponent above 0
        return cls(kind, member, direct - direct.max(axis=1, keepdims=True), query, key, value, w["out"] @ w["read"], near)

    def log_likelihood(self, before: np.ndarray, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each of ``symbols``, following ``before``; texts start at ``first``."""
        n, context = len(symbols), len(self.near) - 1
        windows = -(-n // WINDOW)
        padded = np.zeros(context + windows * WINDOW, before.dtype)
        padded[context : context + n] = before
        age = np.full(windows * WINDOW, context, np.int32)  # symbols before each one in its text, up to the reach
        for back in range(context):
            at = first + back
            at = at[at < n]
            age[at] = np.minimum(age[at], back)
        age = age.reshape(windows, WINDOW)
        band = _band(WINDOW, WINDOW + context, self.near)
        distance = np.arange(context, context + WINDOW)[:, None] - np.arange(WINDOW + context)
        out, ones = np.zeros(windows * WINDOW, np.float32), np.ones(self.read.shape[1], np.float32)
        goal = np.zeros(windows * WINDOW, np.int64)
        goal[:n] = self.kind[symbols]
        for w in range(0, windows, ROWS):
            more = min(ROWS, windows - w)
            part = padded[w * WINDOW : (w + more) * WINDOW + context]
            view = np.lib.stride_tricks.sliding_window_view(part, WINDOW + context)[::WINDOW]
            own = part[context:]
            share = self.query[own].reshape(more, WINDOW, HEAD) @ self.key[view].swapaxes(1, 2)
            share += band
            young = np.flatnonzero((age[w : w + more] < context).any(axis=1))
            if len(young):
                share[young] = np.where(distance > age[w + young][:, :, None], np.float32(-1e9), share[young])
            np.exp(share, out=share)
            seen = share @ self.value[view]
            seen /= share.sum(axis=2, keepdims=True) + np.float32(1e-37)
            score = self.direct.take(own, axis=0)
            score += seen.reshape(-1, HEAD) @ self.read
            at = slice(w * WINDOW, (w + more) * WINDOW)
            picked = score[np.arange(len(own)), goal[at]]
            np.exp(score, out=score)
            out[at] = picked - np.log(score @ ones)
        return out[:n] + self.member[before, symbols]
