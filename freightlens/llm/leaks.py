"""Find the words of documents that repeat passages of a benchmark.

Texts are compared as words: runs of ASCII letters (without case), ASCII digits and
characters beyond ASCII. A phrase is ``length`` consecutive words of a
benchmark item; an item with fewer words is one phrase. Every document word inside
an occurrence of a phrase is hit.

A run of documents is a shard. Its text is indexed once (``FmIndex``) and
answers all phrases together: backward search narrows each phrase to a range of sorted
suffixes, and sampled suffix positions say where in the shard they lie. The
index is compact because words that no item has are only separators, and stretches between
separators that are too short for any phrase are left out.

Shards need nothing from each other, so there is no shuffle and results do not
depend on how documents are dealt out. The phrases travel to every task. They are
collected in blocks of at most ``block_bytes`` of item text, each searched in a pass of its own.

A null or empty text has no words, a null or empty item no phrases. Repeated
items count once by their id.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import annotate, free_name, struct
from freightlens.llm.words import ALPHANUMERIC, split

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Phrases:
    """Benchmark phrases as rows of word numbers, right-aligned and padded with 0."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        words = split(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        of, counts = words.of[:-1], np.diff(words.of)
        windows = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), windows)
        start = of[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = start[:, None] + np.arange(length) - np.maximum(length - counts[item], 0)[:, None]
        rows = np.where(place >= start[:, None], numbers[np.maximum(place, 0)] + 1, 0).astype(np.int32) if len(item) else np.zeros((0, length), np.int32)
        self.words, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.sizes = (self.words > 0).sum(axis=1)
        self.names = [name for name, _ in items]
        order = np.argsort(phrase.ravel(), kind="stable")
        self.owners, self.first = item[order], np.concatenate([[0], np.cumsum(np.bincount(phrase.ravel(), minlength=len(self.words)))])

    def items(self, phrase: int) -> set[str]:
        """Ids of the items that hold a phrase."""
        return {self.names[i] for i in self.owners[self.first[phrase]:self.first[phrase + 1]].tolist()} - {None}

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers by hash; 0 for words of no item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in ascending order, by doubling the sorted length; a suffix precedes its extensions."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class WaveletTree:
    """Counts of a symbol before a position, a bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end."""
        first = np.zeros_like(ends)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            first = np.where(one, zeros + before[first], first - before[first])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - first


class FmIndex:
    """Full-text index of a sequence of word numbers."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.concatenate([symbols + 1, [0]])  # the end sorts before all words
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, int(symbols.max()).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.sampled = np.where(order % sample == 0, order, -1)

    def back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """From bounds among the suffixes to the bounds of those suffixes with ``symbols`` before them."""
        return self.smaller[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence."""
        known = phrases.max(axis=1, initial=0) + 2 < len(self.smaller)
        active = np.flatnonzero(known)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.last))
        done = [(active[:0], low[:0], high[:0])]
        for step in range(phrases.shape[1]):
            whole = sizes[active] == step
            done.append((active[whole], low[whole], high[whole]))
            active, low, high = active[~whole], low[~whole], high[~whole]
            words = phrases[active, -1 - step] + 1
            low, high = self.back(words, low), self.back(words, high)
            left = low < high
            active, low, high = active[left], low[left], high[left]
        found, low, high = (np.concatenate(x) for x in zip(*done, (active, low, high)))
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return np.repeat(found, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, found by stepping back to the next sampled one."""
        position, steps, open_ = self.sampled[rows], 0, np.flatnonzero(self.sampled[rows] < 0)
        rows = rows[open_]
        while len(open_):
            rows, steps = self.back(self.last[rows], rows), steps + 1
            position[open_] = np.where(self.sampled[rows] >= 0, self.sampled[rows] + steps, -1)
            left = position[open_] < 0
            open_, rows = open_[left], rows[left]
        return position


def candidates(numbers: np.ndarray, of: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of known words that can hold a phrase: their word numbers with a 0 after each, and their places."""
    known = numbers > 0
    starts, ends = known.copy(), known.copy()
    starts[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    firsts, lasts = of[:-1][of[:-1] < len(known)], of[1:][of[1:] > 0] - 1
    starts[firsts], ends[lasts] = known[firsts], known[lasts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long] + 1
    places = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), sizes) + np.arange(sizes.sum())
    symbols = numbers[np.minimum(places, len(numbers) - 1)] if len(places) else places
    symbols[np.cumsum(sizes) - 1] = 0
    return symbols, places


def hits(texts: pa.Array, phrases: Phrases) -> pa.StructArray:
    """Number of words, places of the hit words, and items that hit, for each text of a shard."""
    words = split(texts, ALPHANUMERIC, lower=True)
    hit, owners = np.zeros(len(words.starts) + 1, np.int64), [set() for _ in range(len(texts))]
    if len(phrases.sizes) and len(words.starts):
        symbols, places = candidates(phrases.number(words.hashes), words.of, int(phrases.sizes.min()))
        if len(symbols):
            found, at = FmIndex(symbols).search(phrases.words, phrases.sizes)
            at = places[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + phrases.sizes[found], -1)
            text = np.searchsorted(words.of, at, "right") - 1
            for t, p in np.unique(np.stack([text, found], axis=1), axis=0).tolist():
                owners[t] |= phrases.items(p)
    marked = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
    ends = np.searchsorted(marked, words.of)
    inside = marked - np.repeat(words.of[:-1], np.diff(ends))
    return struct(n_words=np.diff(words.of).astype(np.int64),
                  hit=pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(inside.astype(np.int32))),
                  items=pa.array([sorted(o) for o in owners], pa.list_(pa.string())))


def joined(found: pa.StructArray, before: pa.StructArray) -> pa.StructArray:
    """Hits and items of the same texts from two blocks of phrases."""
    both = {name: pa.array([sorted({*a, *b}) for a, b in zip(found.field(name).to_pylist(), before.field(name).to_pylist())], found.field(name).type)
            for name in ("hit", "items")}
    return struct(n_words=found.field("n_words"), **both)


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text", into: str = "leaks",
               item_id: str = "item_id", item_text: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with a struct column ``into``.

    ``n_words`` counts the text's words, ``hit`` holds the places (from 0) of those inside a benchmark phrase,
    ``items`` the ids, as strings, of the items they come from, and ``rest`` the text without its hit words, null where there are none.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, before = 1 + size // block_bytes, None
    fields = "n_words long, hit array<int>, items array<string>"
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases, last = Phrases([tuple(r) for r in rows.collect()], length), block == blocks - 1

        def search(phrases=phrases, last=last):
            def say(texts: pa.Array, known: pa.StructArray | None = None) -> pa.StructArray:
                found = hits(texts, phrases) if known is None else joined(hits(texts, phrases), known)
                if not last:
                    return found
                rest = [without_words(t, h) if h else None for t, h in zip(texts.to_pylist(), found.field("hit").to_pylist())]
                return struct(**{n: found.field(n) for n in ("n_words", "hit", "items")}, rest=pa.array(rest, pa.string()))

            return say

        name = into if last else free_name(docs, "_found")
        docs = annotate(docs, search, f"{fields}, rest string" if last else fields, text, name, before)
        if before:
            docs = docs.drop(before)
        if not last:
            docs = docs.checkpoint()  # one block is done, and its phrases are gone, before the next is read
        before = name
    return docs


def without_words(text: str, hit: list[int]) -> str:
    """``text`` without the words at the given places, nor what stands between neighbouring ones."""
    gone, spans = set(hit), []
    for i, word in enumerate(WORD.finditer(text)):
        if i in gone:
            if i - 1 in gone:
                spans[-1][1] = word.end()
            else:
                spans.append([*word.span()])
    kept, done = [], 0
    for start, end in spans:
        kept.append(text[done:start])
        done = end
    return "".join([*kept, text[done:]])
