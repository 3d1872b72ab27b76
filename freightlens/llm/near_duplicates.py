"""Join documents whose sets of word shingles have a Jaccard similarity of a threshold or more.

Equal sets are one vertex, so copies cost nothing further. Vertices that can be similar meet in
buckets: if two sets are that similar, they share one of the first few members
under any common order (prefix filtering). The order used here puts shingles that many documents share last, so that a
passage in a third of the corpus doesn't bring a third of the corpus together; among the others, those
of many letters come first, because they are rare. Buckets with the same
members count once.

In a bucket, each set is a point whose coordinates count its shingles in ``GROUPS`` hash
groups. The points are packed into the leaves of an R-tree. The overlap of two sets
is at most the sum of their coordinates' minima, and that of a set and anything in a leaf at most
the same sum with the leaf's upper corner, so most leaves and points fall away. Only for sets that may
still be linked are the shingles themselves sent, once each, and their overlaps counted. Pairs that are already linked through others are passed over:
the result is every component, and no link between components is lost.

Words are runs of anything but ASCII white space, A-Z without case. A text
with fewer words than a shingle has one shingle of all its words. Null and
wordless texts have none and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.columns import text_slices
from freightlens.llm.components import connected_components
from freightlens.llm.words import NOT_SPACE, mix, sequence_hashes, split, whole_windows

GROUPS, MOST_GROUPS = 64, 4096
LEAF = 32
#: Points, and shingles, that are compared in one task; larger buckets are compared in tiles.
TILE_POINTS, TILE_SHINGLES = 8192, 1_000_000
#: Slots, by hash, in which the occurrences of shingles are counted: a fixed 8 MB a task, whatever the corpus.
SLOTS, SLOT_PIECE = 1 << 20, 1 << 12


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text its distinct shingles as ascending numbers: the more letters, the smaller."""
    words = split(texts, NOT_SPACE, lower=True)
    hashes = sequence_hashes(words.hashes, size)
    if len(hashes):
        letters = np.minimum(words.ends[size - 1:] - words.starts[:len(hashes)], 255).astype(np.uint64)
        hashes = (hashes >> np.uint64(8)) | ((np.uint64(255) - letters) << np.uint64(56))
    out = []
    for a, b in zip(words.of[:-1].tolist(), words.of[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(hashes[a:b - size + 1]))
        else:
            out.append(sequence_hashes(words.hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def set_numbers(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each whole set."""
    totals = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    return mix(mix(totals) + np.array([len(s) for s in sets], np.uint64)).view(np.int64)


def linked(common: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` members reach the threshold."""
    return 100 * common >= percent * (a + b - common)


def groups_for(size: int) -> int:
    """Number of hash groups that tells sets of this size apart: about one for eight shingles, a power of two."""
    return min(max(GROUPS, 1 << (max(size, 1) - 1).bit_length() >> 3), MOST_GROUPS)


def point(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many shingles fall into each hash group."""
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


class CountTree:
    """Sets as points of group counts, packed by size into leaves with an upper corner each."""

    def __init__(self, points: np.ndarray, percent: int):
        sizes = points.sum(axis=1)
        self.order = np.argsort(sizes, kind="stable")
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        leaves = np.arange(0, len(points), LEAF)
        self.corners, self.smallest = np.maximum.reduceat(self.points, leaves), self.sizes[leaves]
        self.root = np.arange(len(points))

    def near(self, a: int) -> np.ndarray:
        """Points after ``a``, not yet joined with it, whose sets can be similar to its own."""
        size, point, first = self.sizes[a], self.points[a], a // LEAF
        bound = np.minimum(self.corners[first:], point).sum(axis=1)
        leaves = first + np.flatnonzero(linked(bound, size, np.maximum(self.smallest[first:], bound), self.percent))
        found = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = found[(found > a) & (found < len(self.root))]
        found = found[self.root[found] != self.root[a]]
        return found[linked(np.minimum(self.points[found], point).sum(axis=1), size, self.sizes[found], self.percent)]

    def join(self, a: int, b: int) -> bool:
        """Note that two points belong together; false if that was known."""
        if self.root[a] == self.root[b]:
            return False
        self.root[self.root == self.root[b]] = self.root[a]
        return True


def possible_links(points: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs that join all points whose sets may be linked, directly or through others.

    Larger sets have points of more groups. A set is compared with those of as many groups and, folded to its
    own number, with those of twice as many; others differ too much in size.
    """
    groups = np.array([len(p) for p in points])
    for width in np.unique(groups).tolist():
        own, wider = np.flatnonzero(groups == width), np.flatnonzero(groups == 2 * width)
        folded = [points[i][:width] + points[i][width:] for i in wider]
        chosen = np.concatenate([own, wider])
        tree = CountTree(np.array([points[i] for i in own] + folded), percent)
        for a in np.flatnonzero(tree.order < len(own)).tolist():
            for b in tree.near(a).tolist():
                if tree.join(a, b):
                    yield int(chosen[tree.order[a]]), int(chosen[tree.order[b]])


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links, as indexes of ``sets``, that join all sets that belong together."""
    tree = CountTree(np.array([point(s, GROUPS) for s in sets]), percent)
    of = np.concatenate([[0], np.cumsum(tree.sizes)])
    members = np.unique(np.concatenate([sets[i] for i in tree.order]), return_inverse=True)[1]
    mark = np.zeros(members.max() + 1, np.int64)
    for a in range(len(sets) - 1):
        near = tree.near(a)
        if not len(near):
            continue
        own = members[of[a]:of[a + 1]]
        mark[own] = 1
        sizes = tree.sizes[near]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        common = np.add.reduceat(mark[members[np.repeat(of[near] - starts, sizes) + np.arange(sizes.sum())]], starts)
        mark[own] = 0
        for b in near[linked(common, tree.sizes[a], sizes, percent)].tolist():
            if tree.join(a, b):
                yield int(tree.order[a]), int(tree.order[b])


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, the same byte of all beside each other: sorted shingles share their first bytes, and small counts have only one that isn't 0."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def levels(totals: np.ndarray) -> np.ndarray:
    """How far the count of each slot stands out: 0 where it is about as usual, then one more for each doubling.

    The measure is how much usual counts vary, not their size. They vary less and less, for their size, as a corpus grows,
    so the repeats that make a shingle common grow far more slowly than the corpus.
    """
    low, middle = np.percentile(totals, [16, 50])  # common shingles only raise counts, so the lower half shows the usual spread
    return np.log2(1 + np.maximum(totals - middle, 0) / max(middle - low, 1)).astype(np.uint8)


def commonness(docs: DataFrame, size: int) -> np.ndarray:
    """For each slot, how common its shingles are (``levels``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, n = np.unique(slots(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column("text"), size)])), return_counts=True)
                totals[found] += n
        pieces = [totals[i:i + SLOT_PIECE].tobytes() for i in range(0, SLOTS, SLOT_PIECE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([n.tobytes() for n in sums.values()], pa.binary())], ["piece", "counts"])

    schema = "piece int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).collect()
    totals = np.frombuffer(b"".join(bytes(r["counts"]) for r in sorted(rows)), np.int64) if rows else np.zeros(SLOTS)
    return levels(totals)


def prefix(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first members of a set, rare ones first, of which any set that is similar enough has at least one in its own prefix."""
    most = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(common[slots(shingles)], kind="stable")[:most]]


def _sets(docs: DataFrame, size: int, schema: str, rows) -> DataFrame:
    """Run ``rows(ids, sets)`` over all documents; it returns the columns of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows(part.column("id"), shingle_sets(part.column("text"), size))], names)

    return docs.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document is linked with, directly or through others.

    Two documents link when at least ``percent`` percent of their joint shingles of ``size`` words are common.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def summaries(ids, sets):
        sizes = np.array([len(s) for s in sets], np.int64)
        return ids, sizes, pa.array(set_numbers(sets), mask=sizes == 0)

    def prefixes(ids, sets):
        sets = [(n, s) for n, s in dict(zip(set_numbers(sets).tolist(), sets)).items() if len(s)]
        heads = [prefix(s, common, percent) for _, s in sets]
        keys = np.concatenate([np.zeros(0, np.uint64), *heads]).view(np.int64)
        return keys, np.repeat(np.array([n for n, _ in sets], np.int64), [len(h) for h in heads])

    def possible(ids, points):
        points = [unpack(p, np.int32) for p in points]
        yield from ((int(ids[a]), int(ids[b])) for a, b in possible_links(points, percent))

    def verified(ids, packed):
        yield from ((int(ids[a]), int(ids[b])) for a, b in links([unpack(p) for p in packed], percent))

    summary = _sets(source, size, "id long, n_shingles long, vertex long", summaries).checkpoint()
    first = summary.filter("vertex is not null").groupBy("vertex").agg(F.min("id").alias("id"), F.max("n_shingles").alias("size"))

    common = commonness(source, size)
    bucket = Window.partitionBy("key")
    keys = _sets(source, size, "key long, vertex long", prefixes).repartition("key")
    keys = keys.withColumn("other", F.min("vertex").over(bucket) != F.max("vertex").over(bucket)).filter("other")
    keys = keys.select("key", "vertex").distinct()
    keys = keys.withColumn("members", F.bit_xor(F.xxhash64("vertex")).over(bucket)).withColumn("n", F.count("*").over(bucket))
    meeting = tiled(keys.select("members", "n", "vertex").distinct().join(first, "vertex"), "members", TILE_POINTS)

    points = _sets(source, size, "id long, point binary", lambda ids, sets: (ids, [pack(point(s, groups_for(len(s)))) for s in sets]))
    near = connected_components(_by_bucket(meeting.join(points, "id"), "point", possible))
    near = near.withColumnRenamed("vertex", "id").join(first, "id").withColumn("n", F.sum("size").over(Window.partitionBy("component"))).checkpoint()
    # Only texts whose slot holds a set that may be linked are read again: at most SLOTS numbers are broadcast.
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    wanted = source.withColumn("slot", slot).join(F.broadcast(near.select(slot.alias("slot")).distinct()), "slot", "left_semi").select("id", "text")
    sets = _sets(wanted, size, "id long, shingles binary", lambda ids, sets: (ids, [pack(s) for s in sets]))
    found = _by_bucket(tiled(near, "component", TILE_SHINGLES).join(sets, "id"), "shingles", verified)
    component = connected_components(found)
    found = summary.join(first.select("vertex", F.col("id").alias("vertex_id")), "vertex", "left").join(
        component.withColumnRenamed("vertex", "vertex_id"), "vertex_id", "left")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "vertex_id", "id").alias("component_id"))


def tiled(rows: DataFrame, group: str, most: int) -> DataFrame:
    """``bucket`` and ``id`` for rows of groups with a total size of ``n``.

    A group larger than ``most`` becomes a bucket for every two of its tiles, so that
    all pairs still meet, but never all members.
    """
    tiles = F.ceil(F.col("n") / most).cast("int")
    rows = rows.select(group, "id", F.pmod(F.xxhash64("id"), tiles).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    return rows.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "id")


def _by_bucket(rows: DataFrame, value: str, pairs) -> DataFrame:
    """Links ``(a, b)`` that ``pairs(ids, values)`` finds in each bucket with more than one row; a task holds one bucket at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, values = None, [], []
        for batch in batches:
            found = []
            for key, doc, content in zip(*(batch.column(c).to_pylist() for c in ("bucket", "id", value))):
                if key != at:
                    found += pairs(np.array(ids), values) if len(ids) > 1 else []
                    at, ids, values = key, [], []
                ids.append(doc)
                values.append(content)
            yield _pairs(found)
        yield _pairs(list(pairs(np.array(ids), values)) if len(ids) > 1 else [])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
