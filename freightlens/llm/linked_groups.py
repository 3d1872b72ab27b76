"""Find the links within groups of any size, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.components import connected_components

Pairs = Callable[[list], Iterator[tuple[int, int]]]


class Joined:
    """Which of some things are known to belong together."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def apart(self, a: int) -> np.ndarray:
        """Things after ``a`` that are not known to belong to it."""
        return a + 1 + np.flatnonzero(self.root[a + 1:] != self.root[a])

    def join(self, a: int, others: np.ndarray) -> Iterator[tuple[int, int]]:
        """Join others with ``a``; yields a pair for each that is news."""
        for b in others.tolist():
            if self.root[a] != self.root[b]:
                self.root[self.root == self.root[b]] = self.root[a]
                yield a, b


def links_within(members: DataFrame, values: DataFrame, most: int, pairs: Pairs) -> DataFrame:
    """Links ``(a, b)`` that join all members of a group that belong together, directly or through others.

    ``members`` has ``group``, ``vertex`` and ``size``, ``values`` has ``vertex`` and ``value``; ``pairs(values)`` yields the
    indexes of pairs that join what belongs together among some values.

    A group with a total size above ``most`` is cut into tiles. Each tile is joined by itself, together with one
    member that is in all of them. If the group is much alike, nearly all of it is one component then, and its pairs
    need no more comparing. Only members outside the largest component meet all other tiles, so no link
    is lost and a large group of copies costs little more than its size.
    """
    totals = members.groupBy("group").agg(F.sum("size").alias("total"), F.min("vertex").alias("first"), F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("total") / most).cast("int")
    rows = members.join(totals.withColumn("tiles", tiles).drop("n", "total"), "group")
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("vertex"), "tiles").cast("int")).checkpoint()
    large = rows.filter("tiles > 1")
    shared = large.filter("vertex = first").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    found = _in_buckets(rows.unionByName(shared).select(F.xxhash64("group", "tile").alias("bucket"), "vertex").distinct(), values, pairs)
    if large.isEmpty():
        return found
    found = found.checkpoint()
    labelled = large.join(connected_components(found), "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    main = labelled.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    rest = labelled.join(main, "group").filter("component <> main")
    # members outside the main component, in tiles of their own, meet every tile of the group
    parts = rest.groupBy("group").agg(F.ceil(F.sum("size") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vertex", F.lit(1)), "parts").cast("int")
    meeting = rest.join(parts, "group").select("group", "vertex", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    waiting = large.join(parts, "group").select("group", "vertex", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "tile")
    again = meeting.unionByName(waiting).select(F.xxhash64("group", "tile", "part").alias("bucket"), "vertex").distinct()
    return found.unionAll(_in_buckets(again, values, pairs))


def _in_buckets(rows: DataFrame, values: DataFrame, pairs: Pairs) -> DataFrame:
    def links(vertices: list[int], held: list) -> pa.RecordBatch:
        found = [(vertices[a], vertices[b]) for a, b in pairs(held)] if len(held) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, vertices, held = None, [], []
        for batch in batches:
            for bucket, vertex, value in zip(*(batch.column(c).to_pylist() for c in ("bucket", "vertex", "value"))):
                if bucket != at:
                    yield links(vertices, held)
                    at, vertices, held = bucket, [], []
                vertices.append(vertex)
                held.append(value)
        yield links(vertices, held)

    return rows.join(values, "vertex").repartition("bucket").sortWithinPartitions("bucket").select("bucket", "vertex", "value").mapInArrow(run, "a long, b long")
