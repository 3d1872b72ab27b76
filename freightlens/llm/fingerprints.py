"""Fingerprint texts by content-defined chunks, and compare fingerprints by containment.

A rolling gear hash of the last 16 bytes decides where a text is cut, so an
insertion moves only the cuts next to it. Cutting is normalised: a cut must meet a
strict condition while a chunk is shorter than ``NORMAL`` and a loose one
afterwards, which keeps chunk sizes close together. A fingerprint is the set of
the chunks' digests, each with its chunk's length as weight, written as 16
hexadecimal digits a chunk in ascending order: 48 bits of digest, 16 bits of length.

The likeness of two fingerprints is the weight of their common chunks over the
weight of the lighter one: 1 when one text's chunks are all in the other, 0 when they share none.

Equal texts have equal fingerprints. Null and empty texts have the empty
fingerprint, which is like itself (1) and nothing else (0).
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from freightlens.llm.columns import annotate, struct
from freightlens.llm.words import span_hashes, utf8

SHORTEST, NORMAL, LONGEST = 16, 64, 256
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
#: Leading bits that must be 0 for a cut before and after the normal size.
_STRICT, _LOOSE = np.uint32(2**32 - 2**24), np.uint32(2**32 - 2**27)


def gear(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of its and the 15 earlier bytes' gear values, each shifted by its distance."""
    value = _GEAR[data]
    for width in (1, 2, 4, 8):
        longer = value.copy()
        longer[width:] += value[:-width] << np.uint32(width)
        value = longer
    return value


def cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks, and the number of chunks of each text."""
    value = gear(data)
    loose = np.flatnonzero((value & _LOOSE) == 0)
    strict = loose[(value[loose] & _STRICT) == 0].tolist()
    loose = loose.tolist()
    ends, counts = [], []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while start < stop:
            end = min(start + LONGEST, stop)
            i = bisect_left(strict, start + SHORTEST - 1)
            if i < len(strict) and strict[i] < min(start + NORMAL, stop):
                end = strict[i] + 1
            else:
                i = bisect_left(loose, start + NORMAL)
                if i < len(loose) and loose[i] < end:
                    end = loose[i] + 1
            ends.append(end)
            start = end
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def fingerprint(texts: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    data, offsets = utf8(texts)
    ends, counts = cuts(data, offsets)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    chunks = (span_hashes(data, starts, ends) & np.uint64(0xFFFFFFFFFFFF0000)) | (ends - starts).astype(np.uint64)
    of = np.concatenate([[0], np.cumsum(counts)])
    return [np.unique(chunks[a:b]).astype(">u8").tobytes().hex() for a, b in zip(of[:-1], of[1:])]


def compare(a: str | None, b: str | None) -> float:
    """Containment of the lighter fingerprint in the other; a null is empty."""
    if not a or not b:
        return float(not a and not b)
    x, y = (np.frombuffer(bytes.fromhex(f), ">u8").astype(np.uint64) for f in (a, b))
    weight = lambda chunks: int((chunks & np.uint64(0xFFFF)).sum())
    return weight(np.intersect1d(x, y, assume_unique=True)) / min(weight(x), weight(y))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([compare(x, y) for x, y in zip(a, b)], dtype=float)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""
    return _likeness(a, b)


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "print") -> DataFrame:
    """``docs`` with a struct column ``into`` whose field ``chunks`` is the text's fingerprint."""
    return annotate(docs, lambda: lambda texts: struct(chunks=pa.array(fingerprint(texts), pa.string())),
                    "chunks string", text, into)
