"""Hashed sets of five-word shingles, computed for a batch of texts at a time."""

from __future__ import annotations

import numpy as np

WORDS = 5

_random = np.random.default_rng(20_240_229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _random.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer than five
    words has one shingle, all its words. One without words, or null, has none.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = ends - starts
    # Each byte counts by its place in its word.
    power = np.full(int(lengths.max()), _BASE)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    letters = _BYTE[data[~space]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    words = _mix(np.add.reduceat(letters * power[place], first))
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.searchsorted(starts, np.append(0, text_ends), side="right")
    bounds[0] = 0
    joined = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for n in range(WORDS if len(joined) else 0):
        joined += words[n:len(words) - WORDS + 1 + n] * _PLACE[n]
    joined = _mix(joined)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(joined[a:b - WORDS + 1]))
        elif b > a:
            out.append(_mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
