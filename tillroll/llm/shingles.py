"""Word shingles of whole Arrow text columns as hashes, computed without a Python loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 18  # bytes hashed at once; a longer word is hashed alone
_TEXT = 1 << 18  # bytes of text handled at once; a longer text is handled alone
TOKEN_BITS = 48


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (capitals A-Z as small letters), and which bytes are in words."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return values, inside


_VALUES, _INSIDE = _letters()
_powers: list[np.ndarray] = [np.empty(0, _U), np.empty(0, _U)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _PIECE + 1), base, _U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(32))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, a = np.empty(len(starts), _U), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _PIECE, "right")))
        low, high = int(starts[a]), int(ends[b - 1])
        power, inverse = _powers_to(high - low + 1)
        sums = np.zeros(high - low + 1, _U)
        np.cumsum(_VALUES[data[low:high]] * power[:high - low], out=sums[1:])
        s, e = starts[a:b] - low, ends[a:b] - low
        out[a:b] = (sums[e] - sums[s]) * inverse[s]
        a = b
    return mix(out)


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """Distinct (shingle << 16 | text) of a few texts, sorted; the shingle has 48 bits."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _INSIDE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    if not len(starts):
        return np.empty(0, _U)
    hashes = _word_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    total = np.zeros(len(starts), _U)
    full = np.ones(len(starts), bool)
    for k in range(words):
        same = np.zeros(len(starts), bool)
        rest = max(0, len(starts) - k)
        same[:rest] = owner[k:] == owner[:rest]
        total[same] += mix(np.roll(hashes, -k)[same] + _U(k + 1))  * _U(2 * k + 1)
        full &= same
    first = np.r_[True, owner[1:] != owner[:-1]]
    keep = full | first  # a text of fewer words is one shingle
    found = np.sort((mix(total[keep]) >> _U(16) << _U(16)) | owner[keep].astype(_U))
    return found[np.r_[True, found[1:] != found[:-1]]]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct (shingle, text number) of a column, sorted by text number within runs of texts.
    NULL and texts without words have none."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], "<i8", len(column) + 1, column.offset * 8)
    whole = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    tokens, owners, a = [np.empty(0, _U)], [np.empty(0, np.int64)], 0
    while a < len(column):
        b = min(max(a + 1, int(np.searchsorted(offsets, offsets[a] + _TEXT, "right")) - 1), a + 65535, len(column))
        found = _shingles(whole[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
        tokens.append(found >> _U(16))
        owners.append((found & _U(0xFFFF)).astype(np.int64) + a)
        a = b
    return np.concatenate(tokens), np.concatenate(owners)


def set_digests(tokens: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the size of its set and a 64-bit digest of it."""
    sizes = np.bincount(owners, minlength=texts)
    order = np.argsort(owners, kind="stable")
    sums = np.r_[_U(0), np.cumsum(mix(tokens[order] + _U(7)))]
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(_U)).view(np.int64)
