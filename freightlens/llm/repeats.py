"""Remove long passages that occur more than once in a corpus.

A passage of ``length`` words is repeated if the same words in the same order also start
anywhere else, in another document or in the same one. Every word inside
a repeated passage goes.

Comparing all passages at once would shuffle a number for every word. Instead,
non-overlapping reference blocks of half a passage are indexed, and every rolling
window of that size is probed against them. A repeated passage always holds a
whole reference block of its other occurrence, so only words around a hit are
looked at again: hits are extended to the full passages around them, and those that occur
again merge into the longest exact repeats.

Documents are dealt into shards of bounded size. A shard sends each distinct window once, however often
it holds it, in arrays dealt by hash, so a passage that a third of all
documents share costs a value for each shard. Answers come back by shard. All three passes over the text
use the same shuffled copy of it. Nothing depends on the order of rows.

Null and empty texts have no words. Words are runs of anything but ASCII white
space, compared unchanged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.words import Words, sequence_hashes, split, whole_windows

SHARD_BYTES = 8 << 20


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``size`` words that lie in one text."""
    whole = np.flatnonzero(whole_windows(words.of, size))
    return whole, sequence_hashes(words.hashes, size)[whole]


def reference_starts(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Marks the windows that are reference blocks: every ``size``-th of each text."""
    first = words.of[np.searchsorted(words.of, starts, "right") - 1]
    return (starts - first) % size == 0


def near_hits(words: Words, hit: np.ndarray, length: int, size: int) -> np.ndarray:
    """Starts of the passages that contain a hit window, given the starts of those."""
    marks = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(marks, np.maximum(hit - (length - size), 0), 1)
    np.add.at(marks, hit + 1, -1)
    near = np.cumsum(marks)[:max(0, len(words.starts) - length + 1)] > 0
    return np.flatnonzero(near & whole_windows(words.of, length))


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks the words inside the passages that start at ``starts``."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, np.minimum(starts + length, n), -1)
    return np.cumsum(marks)[:-1] > 0


class Question:
    """Values of a shard, dealt to buckets by their leading bits; the next ``width`` bytes are sent."""

    schema = "bucket int, shard int, values binary, often binary, wanted binary"

    def __init__(self, bits: int, width: int):
        self.bits, self.width = bits, width

    def short(self, hashes: np.ndarray) -> np.ndarray:
        """Hashes cut to the bits that are compared."""
        return hashes >> np.uint64(max(0, 64 - self.bits - 8 * self.width))

    def ask(self, shard: int, hashes: np.ndarray, wanted: np.ndarray) -> pa.Table:
        """The distinct values, whether each occurs more than once here, and whether it is wanted."""
        values, at, counts = np.unique(self.short(hashes), return_inverse=True, return_counts=True)
        want = np.zeros(len(values), bool)
        want[at[wanted]] = True
        shift = np.uint64(min(8 * self.width, 64 - self.bits))
        buckets = (values >> shift).astype(np.int64) if self.bits else np.zeros(len(values), np.int64)
        firsts = np.flatnonzero(np.diff(buckets, prepend=-1))
        kind = "<u4" if self.width == 4 else "<u8"
        rows = [(values[a:b].astype(kind).tobytes(), np.packbits(counts[a:b] > 1).tobytes(), np.packbits(want[a:b]).tobytes())
                for a, b in zip(firsts, [*firsts[1:], len(values)])]
        return pa.table({"bucket": pa.array(buckets[firsts], pa.int32()), "shard": pa.array([shard] * len(firsts), pa.int32())}
                        | {n: pa.array([r[i] for r in rows], pa.binary()) for i, n in enumerate(("values", "often", "wanted"))})

    def answer(self, asked: pa.Table) -> pa.Table:
        """For each shard, its values of this bucket that occur elsewhere too and that some shard wanted."""
        kind = "<u4" if self.width == 4 else "<u8"
        parts = [np.frombuffer(v, kind) for v in asked["values"].to_pylist()]
        flags = [np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=len(p)) for f, p in zip(asked[c].to_pylist(), parts)])
                 for c in ("often", "wanted")]
        distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
        found = (np.bincount(at, 1 + flags[0]) > 1) & (np.bincount(at, flags[1]) > 0)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        hits = [p[f] for p, f in zip(parts, np.split(found[at], cuts))]
        full = [i for i, h in enumerate(hits) if len(h)]
        return pa.table({"shard": asked["shard"].take(pa.array(full, pa.int64())), "bucket": asked["bucket"].take(pa.array(full, pa.int64())),
                         "values": pa.array([hits[i].tobytes() for i in full], pa.binary())})

    def among(self, hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Marks the hashes that the answers to this shard name."""
        shift, kind = np.uint64(min(8 * self.width, 64 - self.bits)), "<u4" if self.width == 4 else "<u8"
        named = [np.frombuffer(v, kind).astype(np.uint64) | (np.uint64(b) << shift if self.width == 4 and self.bits else np.uint64(0))
                 for b, v in zip(answers["bucket"].to_pylist(), answers["values"].to_pylist())]
        return np.isin(self.short(hashes), np.concatenate([np.zeros(0, np.uint64), *named]))

    def resolve(self, asked: DataFrame) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(lambda table: self.answer(table), "shard int, bucket int, values binary")


def remove_repeats(docs: DataFrame, length: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, and ``kept``: the remaining words, joined by single spaces."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # the number of arrays sent is the square of the number of shards, so shards grow with the root of the corpus
    shards = 1 + int(total // max(SHARD_BYTES, math.sqrt(100 * total)))
    bits, size = (shards - 1).bit_length(), (length + 1) // 2
    blocks, passages = Question(bits, 4), Question(bits, 8)
    dealt = source.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int"))

    def index_and_probe(table: pa.Table) -> pa.Table:
        words = split(_texts(table))
        starts, hashes = windows(words, size)
        return blocks.ask(table["shard"][0].as_py(), hashes, reference_starts(words, starts, size))

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return passages.ask(0, np.zeros(0, np.uint64), np.zeros(0, bool))
        words = split(_texts(table))
        starts, hashes = windows(words, size)
        starts = near_hits(words, starts[blocks.among(hashes, answers)], length, size)
        return passages.ask(table["shard"][0].as_py(), sequence_hashes(words.hashes, length)[starts], np.ones(len(starts), bool))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = split(_texts(table))
        starts, hashes = windows(words, length)
        gone = covered(len(words.starts), starts[passages.among(hashes, answers)], length)
        kept = [b" ".join(_kept(words, gone, a, b)).decode() for a, b in zip(words.of[:-1].tolist(), words.of[1:].tolist())]
        before = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(words.of).astype(np.int64),
                         "n_removed": np.diff(before[words.of]).astype(np.int64), "kept": pa.array(kept, pa.string())})

    hits = blocks.resolve(dealt.groupBy("shard").applyInArrow(index_and_probe, Question.schema))
    repeated = passages.resolve(dealt.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(extend, Question.schema))
    kind = source.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept string")


def _texts(table: pa.Table) -> pa.Array:
    found = table["text"].combine_chunks()
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def _kept(words: Words, gone: np.ndarray, a: int, b: int) -> list[bytes]:
    """The words a to b of the shard that stay."""
    if a == b:
        return []
    base = int(words.starts[a])
    raw = words.data[base:int(words.ends[b - 1])].tobytes()
    if not gone[a:b].any():
        return raw.split()
    stay = a + np.flatnonzero(~gone[a:b])
    return [raw[s:e] for s, e in zip((words.starts[stay] - base).tolist(), (words.ends[stay] - base).tolist())]
