"""Words and word sequences of many texts as numpy arrays.

The texts of a batch are read as one UTF-8 byte array. Words are found and
hashed there without making a Python object per word, which is what lets the
duplicate and leak searches read whole corpora.

A hash is a polynomial over random 64-bit values, modulo 2**64, passed through
a bijective mixer. Two different words or sequences share one with a
probability of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
_ODD = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(_ODD, BLOCK + 1)
_INVERSE = _powers(pow(_ODD, -1, 1 << 64), BLOCK + 1)
_BYTE = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32

#: Bytes that belong to a word: all but the six white-space characters of ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """The words of a run of texts: byte spans, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    of: np.ndarray  # the words of text i are of[i]:of[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (a null is empty) and the offsets between them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes in each span; spans ascend and don't overlap."""
    values = _BYTE[_LOWER] if lower else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        piece = data[base:int(ends[j - 1])]
        power, inverse = _POWER, _INVERSE
        if len(piece) > BLOCK:  # one span longer than a block
            power, inverse = _powers(_ODD, len(piece) + 1), _INVERSE[:1]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], out=total[1:])
        at = starts[i:j] - base
        out[i:j] = (total[ends[i:j] - base] - total[at]) * inverse[at]
        i = j
    return mix(out)


def split(texts: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of each text: maximal runs of the bytes marked in ``letters``; ``lower`` folds A-Z."""
    data, offsets = utf8(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    starts[cuts] = inside[cuts]  # a word never runs from one text into the next
    starts = np.flatnonzero(starts)
    stops = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by doubling the run."""
    total, done, power, width = None, 0, hashes, 1
    odd = lambda n: np.uint64(pow(_ODD, n, 1 << 64))
    while True:
        if length & width:
            if total is None:
                total, done = power, width
            else:
                n = len(hashes) - done - width + 1
                if n <= 0:
                    return np.zeros(0, np.uint64)
                total, done = total[:n] * odd(width) + power[done:done + n], done + width
        if done == length:
            return mix(total[:max(0, len(hashes) - length + 1)])
        n = len(hashes) - 2 * width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        power = power[:n] * odd(width) + power[width:width + n]
        width *= 2


def whole_windows(of: np.ndarray, length: int) -> np.ndarray:
    """Marks the window starts, among all but the last ``length - 1`` words, whose window stays in one text."""
    n = int(of[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    owner = np.repeat(np.arange(len(of) - 1), np.diff(of))
    return owner[:n] == owner[length - 1:]
