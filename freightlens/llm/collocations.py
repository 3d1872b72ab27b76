"""Phrases whose words occur together far more often than by chance, for each language.

Counting every phrase of a few words means counting every node of a suffix tree of the corpus, cut
off at that depth. The tree is far larger than any memory, so it is partitioned vertically: suffixes
are dealt to groups by their first word, and each group builds its own subtree. A word that would
fill a group by itself is dealt by its first two words instead, and so on, so no
word is too frequent for a group.

* A first pass finds the size of the corpus and those heavy prefixes.
* A second pass turns runs of text into their distinct suffixes with counts, and sends them to their groups as
  packed tries.
* A group merges its tries into one sorted list of suffixes. Nodes are runs of equal prefixes there, and the count
  of a node is the total of its leaves. Nodes below the wanted frequency go at once.

Scores, containment and ranks are joins and aggregates over the frequent phrases that remain. Words travel as
64-bit hashes; a third pass reads the words of the ranked phrases from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.columns import text_slices
from freightlens.llm.words import mix, split

RUN_BYTES = 8 << 20
#: Suffixes that a group holds in memory.
GROUP_SUFFIXES = 1 << 20
UNKNOWN = "und"
#: Slots of the table of words to look up; a word that shares one with a ranked word is read and then dropped.
SLOTS = 1 << 20

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
LETTERS = ~PIECE_ENDS
LETTERS[[0x20, 0x09]] = False


class Run:
    """The words of some texts in one language; ``follow`` is the number of words after each in its piece."""

    def __init__(self, texts: pa.Array):
        self.words = words = split(texts, LETTERS, lower=True)
        self.hashes = np.maximum(words.hashes, np.uint64(1))  # 0 stands for the end of a piece
        n = len(self.hashes)
        piece = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.data], dtype=np.int32)])[words.starts]
        last = np.ones(n, bool)
        last[:-1] = np.diff(piece) > 0
        last[words.of[1:][words.of[1:] > 0] - 1] = True
        last = np.flatnonzero(last)
        self.follow = last[np.searchsorted(last, np.arange(n))] - np.arange(n)

    def suffixes(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct suffixes, cut to ``depth`` words, as rows of hashes, and their counts. Rows with equal first words stand together."""
        bits = 63 // depth  # a suffix is sorted as one number, so a part has no more words than these bits can tell apart
        step = (1 << bits) - depth
        for start in range(0, len(self.hashes), step):
            size = min(step, len(self.hashes) - start)
            known, number = np.unique(self.hashes[start:start + size + depth - 1], return_inverse=True)
            known, number = np.concatenate([np.zeros(1, np.uint64), known]), np.concatenate([number + 1, np.zeros(depth, np.int64)])
            key = np.zeros(size, np.int64)
            for d in range(depth):
                key = key << bits | np.where(self.follow[start:start + size] >= d, number[d:d + size], 0)
            key, counts = np.unique(key, return_counts=True)
            yield np.stack([known[key >> bits * (depth - 1 - d) & (1 << bits) - 1] for d in range(depth)], 1), counts


def prefix_hashes(suffixes: np.ndarray) -> np.ndarray:
    """For each suffix a hash of its first word, of its first two words, and so on."""
    out = mix(suffixes)
    for d in range(1, out.shape[1]):
        out[:, d] = mix(out[:, d - 1] * np.uint64(3) + out[:, d])
    return out


def new_nodes(suffixes: np.ndarray) -> np.ndarray:
    """Marks, for each row and depth, a prefix that the row before does not have."""
    new = np.ones(suffixes.shape, bool)
    new[1:] = np.logical_or.accumulate(suffixes[1:] != suffixes[:-1], axis=1)
    return new


def pack(suffixes: np.ndarray, counts: np.ndarray) -> bytes:
    """Suffixes and counts as a trie: a word is written only where its prefix is new."""
    new = new_nodes(suffixes)
    words = [suffixes[new[:, d], d].tobytes() for d in range(suffixes.shape[1])]
    return b"".join([np.packbits(new).tobytes(), counts.astype(np.uint32).tobytes(), *words])


def unpack(packed: bytes, size: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    head = -(-size * depth // 8)
    new = np.unpackbits(np.frombuffer(packed, np.uint8, head), count=size * depth).reshape(size, depth)
    counts = np.frombuffer(packed, np.uint32, size, head).astype(np.int64)
    words, suffixes = np.frombuffer(packed[head + 4 * size:], np.uint64), np.empty((size, depth), np.uint64)
    for d in range(depth):
        place = np.cumsum(new[:, d], dtype=np.int64)
        suffixes[:, d], words = words[place - 1], words[place[-1]:]
    return suffixes, counts


def subtree(suffixes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth its nodes, as the words that lead to them, and their counts."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, counts = suffixes[order], counts[order]
    new = new_nodes(suffixes)
    for d in range(suffixes.shape[1]):
        first = np.flatnonzero(new[:, d])
        real = suffixes[first, d] > 0
        yield suffixes[first[real], :d + 1], np.add.reduceat(counts, first)[real]


def _each_run(docs: DataFrame, schema: str, columns: Callable[[Run], Iterator[tuple]]) -> DataFrame:
    """``lang`` and the columns of ``schema`` that ``columns`` yields for each run of text."""
    names = ["lang", *(c.split()[0] for c in schema.split(", "))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", RUN_BYTES):
                for lang in part.column("lang").unique():
                    for found in columns(Run(part.column("text").filter(pc.equal(part.column("lang"), lang)))):
                        arrays = [pa.array(c) for c in found]
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(arrays[0])), *arrays], names)

    return docs.mapInArrow(read, f"lang string, {schema}")


def corpus_prefixes(docs: DataFrame, depth: int, group_suffixes: int) -> DataFrame:
    """Words of each language (``prefix`` null), and prefixes with so many distinct suffixes that a group should not take them whole."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    heavy = group_suffixes / 4
    share = heavy / max(1, size)  # a corpus has half as many words as bytes at most

    def prefixes(run: Run) -> Iterator[tuple]:
        yield pa.nulls(1, pa.int64()), np.array([len(run.hashes)])
        for suffixes, _ in run.suffixes(depth):
            hashes, new = prefix_hashes(suffixes), new_nodes(suffixes)
            for d in range(depth - 1):
                first = np.flatnonzero(new[:, d])
                under = np.diff([*first, len(new)])
                # what stays below its share in every run adds up to less than half of a heavy prefix
                many = (under >= share * len(new)) & (suffixes[first, d] > 0)
                yield hashes[first[many], d].view(np.int64), under[many]

    seen = _each_run(docs, "prefix long, n long", prefixes).groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
    return seen.filter(F.col("prefix").isNull() | (F.col("n") > heavy / 2)).checkpoint()


def count_phrases(docs: DataFrame, depth: int, least: int, prefixes: DataFrame, group_suffixes: int) -> DataFrame:
    """``lang``, ``words`` (hashes) and ``n`` of the phrases of up to ``depth`` words that occur at least ``least`` times."""
    groups = 1 + (prefixes.filter("prefix is null").agg(F.sum("n")).first()[0] or 0) // group_suffixes
    # a few prefixes for each group at most
    found = prefixes.filter("prefix is not null").select("prefix").distinct().toArrow()["prefix"]
    heavy = np.sort(found.to_numpy().astype(np.int64)).view(np.uint64)

    def deal(run: Run) -> Iterator[tuple]:
        for suffixes, counts in run.suffixes(depth):
            hashes = prefix_hashes(suffixes)
            key, whole = hashes[:, 0].copy(), np.zeros(len(hashes), bool)
            for d in range(depth - 1):
                whole |= ~np.isin(hashes[:, d], heavy)
                key[~whole] = hashes[~whole, d + 1]
            group = (key % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            parts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
            yield group[order[first]], np.array([len(p) for p in parts]), pa.array([pack(suffixes[p], counts[p]) for p in parts], pa.binary())

    def count(key: tuple, table: pa.Table) -> pa.Table:
        parts = [unpack(s, n, depth) for s, n in zip(table["suffixes"].to_pylist(), table["size"].to_pylist())]
        nodes = []
        for words, n in subtree(*(np.concatenate(p) for p in zip(*parts))):
            kept = (n >= least) | np.isin(prefix_hashes(words)[:, -1], heavy)  # a heavy prefix has leaves in other groups too
            offsets = np.arange(0, kept.sum() * words.shape[1] + 1, words.shape[1], dtype=np.int32)
            phrases = pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[kept].ravel().view(np.int64)))
            nodes.append(pa.table({"lang": pa.repeat(key[0], len(phrases)), "words": phrases, "n": n[kept]}))
        return pa.concat_tables(nodes)

    dealt = _each_run(docs, "group long, size long, suffixes binary", deal)
    nodes = dealt.groupBy("lang", "group").applyInArrow(count, "lang string, words array<long>, n long")
    return nodes.groupBy("lang", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``lang``, ``words``, ``a``, ``l``, ``r`` and ``score`` of each phrase of several words, at its lowest-scoring cut."""
    cut = phrases.filter(F.size("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.select("lang", F.col("words").alias("phrase"), F.col("n").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("first"),
                     F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("words").alias(part), F.col("n").alias(name)), ["lang", part])
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("up", whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("down", whole("l") * whole("r"))
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r", "a"))
    return cut.groupBy("lang", F.col("phrase").alias("words")).agg(lowest.alias("cut")).select("lang", "words", "cut.a", "cut.l", "cut.r", "cut.score")


def phrases_inside(words: str) -> Column:
    """The shorter phrases of two words or more in a phrase of three or more."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice(words, i, n))))


def words_in_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lang``, ``hash`` and ``word`` of the wanted hashes."""
    slots = np.zeros(SLOTS, bool)
    slots[wanted.select(F.pmod("hash", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def look_up(run: Run) -> Iterator[tuple]:
        hashes, at = np.unique(run.hashes, return_index=True)
        found = slots[(hashes % np.uint64(SLOTS)).astype(np.int64)]
        words = run.words
        text = [words.data[words.starts[i]:words.ends[i]].tobytes().lower().decode() for i in at[found].tolist()]
        yield hashes[found].view(np.int64), pa.array(text, pa.string())

    return _each_run(docs, "hash long, word string", look_up).join(wanted, ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.min("word").alias("word"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, count: int = 2000, text: str = "text",
                 lang: str = "lang", group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``count`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are runs of anything but spaces, tabs, line ends and ``.,;:!?``, A-Z without case; a phrase spans spaces and tabs only.
    Candidates have 2 to ``longest`` words and occur ``least`` times. A candidate that occurs ``a`` times, and its parts at a cut ``l`` and ``r``
    times, scores a million times a * a / (l * r), rounded down; its lowest-scoring cut counts, the
    first of several. A candidate goes if a longer one holds it and has ``inside_percent`` percent of its occurrences. ``n`` is the
    number of words of the language. Equal scores rank by ``a``, then by phrase.

    A null text is empty, a null language is ``und``. Rows are not told apart, so repeated rows count as often as they occur.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    prefixes = corpus_prefixes(docs, longest, group_suffixes)
    phrases = count_phrases(docs, longest, least, prefixes, group_suffixes).checkpoint()
    holding = phrases.filter(F.size("words") > 2).select("lang", F.explode(phrases_inside("words")).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("most"))
    scored = score_phrases(phrases).join(holding, ["lang", "words"], "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < inside_percent * F.col("a"))).drop("most")
    order = [F.desc("score"), F.desc("a")]
    by_lang = Window.partitionBy("lang")
    # all phrases that tie for the last place stay until their words are known
    best = scored.withColumn("place", F.rank().over(by_lang.orderBy(*order))).filter(F.col("place") <= count).drop("place").checkpoint()
    parts = best.select("lang", "words", F.posexplode("words").alias("at", "hash"))
    named = parts.join(words_in_text(docs, parts.select("lang", "hash").distinct()), ["lang", "hash"])
    spelt = named.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = best.join(spelt, ["lang", "words"]).withColumn("rank", F.row_number().over(by_lang.orderBy(*order, "phrase")).cast("long"))
    sizes = prefixes.filter("prefix is null").select("lang", "n")
    return ranked.filter(F.col("rank") <= count).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
