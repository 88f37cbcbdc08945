"""A character-level bidirectional LSTM with a CRF on top, written and trained in numpy."""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import cache

import numpy as np

HIDDEN = 16
TAGS = 9  # outside, then begin and inside of each of four kinds
SYMBOLS = "@.-+()_%/:#,;='\"!?&*$ \n\t"
CLASSES = 6 + len(SYMBOLS)  # padding, digit, small letter, capital, other letter, other


def classes(texts: Sequence[str], width: int) -> np.ndarray:
    """A row of character classes for each text, padded with 0."""
    codes = np.zeros((len(texts), width), np.uint32)
    for row, text in zip(codes, texts):
        row[:len(text)] = np.frombuffer(text[:width].encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.full(128, 5, np.uint8)
    table[0], table[48:58], table[97:123], table[65:91] = 0, 1, 2, 3
    for k, c in enumerate(SYMBOLS):
        table[ord(c)] = 6 + k
    return np.where(codes < 128, table[np.minimum(codes, 127)], 4)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


class SpanTagger:
    """Weights, training step and decoding. Both reading directions are one stacked computation."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.25, shape).astype("f4")
        self.w = {"in": normal(2, CLASSES, 4 * HIDDEN), "rec": normal(2, HIDDEN, 4 * HIDDEN),
                  "out": normal(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, "f4"), "move": np.zeros((TAGS, TAGS), "f4")}
        self.w["in"][:, :, HIDDEN:2 * HIDDEN] += 1  # start by remembering

    def _read(self, x: np.ndarray, keep: bool = False):
        """States of both directions, time first: (time, 2, batch, hidden)."""
        steps, n = x.shape[1], x.shape[0]
        both = np.stack([x.T, x.T[::-1]], 1)  # time, direction, batch
        h = c = np.zeros((2, n, HIDDEN), "f4")
        states, past = np.empty((steps, 2, n, HIDDEN), "f4"), []
        for t in range(steps):
            z = h @ self.w["rec"]
            z[0] += self.w["in"][0][both[t, 0]]
            z[1] += self.w["in"][1][both[t, 1]]
            gates = _sigmoid(z[..., :3 * HIDDEN])
            i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
            g = np.tanh(z[..., 3 * HIDDEN:])
            before, c = c, f * c + i * g
            tc = np.tanh(c)
            last, h = h, o * tc
            states[t] = h
            if keep:
                past.append((i, f, o, g, before, tc, last))
        return both, states, past

    def _emit(self, states: np.ndarray) -> np.ndarray:
        joined = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        return joined @ self.w["out"] + self.w["bias"]  # time, batch, tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss and its gradients for the tags ``y`` of ``x``."""
        both, states, past = self._read(x, keep=True)
        e, move, n = self._emit(states), self.w["move"], len(x)
        steps = len(e)
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, steps):
            ahead[t] = e[t] + _logsum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _logsum(move + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _logsum(ahead[-1], 1)
        de = np.exp(ahead + behind - whole[None, :, None])
        yt, rows = y.T, np.arange(n)
        pairs = np.exp(ahead[:-1, :, :, None] + move + (e[1:] + behind[1:])[:, :, None, :] - whole[None, :, None, None])
        dmove = pairs.sum((0, 1))
        np.subtract.at(dmove, (yt[:-1].ravel(), yt[1:].ravel()), 1)
        gold = e[np.arange(steps)[:, None], rows, yt].sum() + move[yt[:-1], yt[1:]].sum()
        de[np.arange(steps)[:, None], rows, yt] -= 1
        de /= n
        joined = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        grads = {"move": dmove / n, "bias": de.sum((0, 1)),
                 "out": joined.reshape(-1, 2 * HIDDEN).T @ de.reshape(-1, TAGS),
                 "in": np.zeros_like(self.w["in"]), "rec": np.zeros_like(self.w["rec"])}
        dj = de @ self.w["out"].T
        dstates = np.stack([dj[..., :HIDDEN], dj[::-1, :, HIDDEN:]], 1)
        dh = dc = np.zeros((2, n, HIDDEN), "f4")
        dz_all = np.empty((steps, 2, n, 4 * HIDDEN), "f4")
        back = self.w["rec"].transpose(0, 2, 1)
        for t in range(steps - 1, -1, -1):
            i, f, o, g, before, tc, last = past[t]
            dh = dh + dstates[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = dz_all[t]
            dz[..., :HIDDEN] = dc * g * i * (1 - i)
            dz[..., HIDDEN:2 * HIDDEN] = dc * before * f * (1 - f)
            dz[..., 2 * HIDDEN:3 * HIDDEN] = dh * tc * o * (1 - o)
            dz[..., 3 * HIDDEN:] = dc * i * (1 - g * g)
            grads["rec"] += last.transpose(0, 2, 1) @ dz
            dh, dc = dz @ back, dc * f
        for d in range(2):
            hot = np.eye(CLASSES, dtype="f4")[both[:, d].ravel()]
            grads["in"][d] = hot.T @ dz_all[:, d].reshape(-1, 4 * HIDDEN)
        return float((whole.sum() - gold) / n), grads

    def fit(self, examples: Sequence[tuple[str, Sequence[tuple[int, int, int]]]], width: int = 64,
            epochs: int = 4, batch: int = 64, rate: float = 0.02) -> SpanTagger:
        """Train on (text, [(kind, start, end)]) of at most ``width`` characters."""
        x = classes([t for t, _ in examples], width)
        y = np.zeros(x.shape, np.intp)
        for row, (_, spans) in zip(y, examples):
            for kind, start, end in spans:
                row[start:end] = 2 + 2 * kind
                row[start] = 1 + 2 * kind
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second = {k: np.zeros_like(v) for k, v in self.w.items()}
        rng, step, total = np.random.default_rng(1), 0, epochs * (len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x) - batch + 1, batch):
                pick = order[at:at + batch]
                _, grads = self.gradients(x[pick], y[pick])
                norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
                step += 1
                for k, g in grads.items():
                    g = g * min(1.0, 5 / norm)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.w[k] -= (rate * (1 - 0.9 * step / total) * (first[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype("f4")
        return self

    def decode(self, texts: Sequence[str], width: int = 0) -> list[list[tuple[float, int, int, int]]]:
        """(score, kind, start, end) of the spans on each text's best path. The score is how far the
        tags beat "outside" for each character. Texts are padded to ``width``, if that is more than the
        longest has, so that a text's spans do not depend on the others."""
        width = max(map(len, texts), default=0) and max(width, *map(len, texts))
        if not width:
            return [[] for _ in texts]
        x = classes(texts, width)
        e = self._emit(self._read(x)[1])
        steps, n = e.shape[:2]
        best, came = e[0], np.empty((steps, n, TAGS), np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.w["move"]
            came[t] = options.argmax(1)
            best = options.max(1) + e[t]
        tags = np.empty((steps, n), np.int8)
        tags[-1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t, np.arange(n), tags[t]]
        out: list[list[tuple[float, int, int, int]]] = [[] for _ in texts]
        for b in np.flatnonzero((tags > 0).any(0)):
            row, t = tags[:, b], 0
            while t < len(texts[b]):
                if row[t] == 0:
                    t += 1
                    continue
                kind, start = (int(row[t]) - 1) // 2, t
                t += 1
                while t < len(texts[b]) and row[t] == 2 + 2 * kind:
                    t += 1
                span = np.arange(start, t)
                score = float((e[span, b, row[span]] - e[span, b, 0]).mean())
                if score > 0:
                    out[b].append((score, kind, start, t))
        return out


def labelled_examples(n: int, seed: int = 5, width: int = 64) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Generated lines with labelled spans: the four kinds in exact and loose forms, and numbers that
    are none (versions, years, prices, hexadecimal keys)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("etaonrishdlucmé", k=rng.randint(1, 9)))
    digits = lambda k: "".join(rng.choices("0123456789", k=k))

    def email() -> str:
        return f"{word()}{rng.choice(['', '.', '_'])}{rng.choice(['', digits(2)])}{rng.choice(['@', '@', ' @ '])}" \
               f"{word()}{rng.choice(['', digits(1)])}.{rng.choice(['com', 'example.com', 'org'])}"

    def ip() -> str:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))

    def card() -> str:
        gap = rng.choice(["", "", " ", "-", "."])
        return gap.join(digits(4) for _ in range(4))

    def phone() -> str:
        area = rng.choice(["({}) ", "{} ", "{}-", "({})"]).format(digits(3))
        return rng.choice(["+1 ", "+49 ", "", "001 "]) + area + digits(3) + rng.choice(["-", " "]) + digits(4)

    def other() -> str:
        return rng.choice([lambda: f"version {digits(1)}.{digits(1)}", lambda: "20" + digits(2), lambda: f"{digits(2)}.{digits(2)}",
                           lambda: f"token = \"{''.join(rng.choices('0123456789abcdef', k=40))}\"", lambda: digits(rng.randint(1, 6)),
                           lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=20)),
                           lambda: f"{word().upper()}-{word().upper()} {digits(1)}.{digits(1)}",
                           lambda: f"password={''.join(rng.choices('0123456789abcdef', k=16))}",
                           lambda: f"{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"{digits(2)}/{digits(2)}/20{digits(2)}", word])()

    makers, out = (email, ip, card, phone), []
    while len(out) < n:
        text, spans = " ".join(word() for _ in range(rng.randint(0, 3))), []
        text += rng.choice([" ", " ", ": ", "\n", " ("]) if text else ""
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.randint(0, 6)
            part = makers[kind]() if kind < 4 else other()
            if kind < 4:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part + rng.choice([" ", " ", ". ", ", ", "\n", "### ", ") "])
        text += " ".join(word() for _ in range(5))
        if all(end < width for *_, end in spans):
            out.append((text[:width], spans))
    return out


@cache
def default_tagger() -> SpanTagger:
    """Trained once for each process, always with the same result."""
    return SpanTagger().fit(labelled_examples(6000))
