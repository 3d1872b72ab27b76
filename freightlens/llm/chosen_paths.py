"""Join documents by the similarity of their shingle sets, along paths of chosen minwise tokens.

Each distinct set is summed up by ``POSITIONS`` minwise tokens: under as many random orders of all shingles, the
set's first one. Two sets agree at a position with a probability equal to their Jaccard similarity.

All sets start in the root of a tree. A node chooses two positions at random and sends each of its sets to two
children, named by the set's tokens there. Similar sets mostly go the same way, others part soon,
even if they share a passage with a third of the corpus. Branching ends where a node is small, or where nearly all of its sets
went the same way, since they are alike then. Such nodes are compared exhaustively, by their minwise tokens.

A pair at the threshold of 0.85 parts in a tree with a probability of about 0.03, so ``TREES`` independent trees lose one
in some ten million. What may be similar is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import text_slices
from freightlens.llm.components import connected_components
from freightlens.llm.linked_groups import Joined, links_within
from freightlens.llm.near_duplicates import set_numbers, shingle_sets
from freightlens.llm.words import mix

POSITIONS, TREES, BRANCHES = 64, 5, 2
#: Sets that a node compares without branching, and the share of a node's sets that makes a child no further worth branching.
SMALL, ALIKE = 256, 0.7
#: How far the share of equal minwise tokens may fall below the threshold by chance: six standard deviations.
SLACK = 0.28
#: Sets that are compared by their tokens in one task, and shingles that are compared in one task.
TILE_SETS, TILE_SHINGLES = 8192, 1_000_000

_ORDERS = np.random.default_rng(20250301).integers(0, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``POSITIONS`` numbers for each set; none is empty."""
    members = mix(np.concatenate(sets))
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    first = [np.minimum.reduceat(members * order, starts) for order in _ORDERS]
    return (np.stack(first, 1) >> np.uint64(32)).astype(np.uint32)


def children(nodes: np.ndarray, tokens: np.ndarray) -> Iterator[np.ndarray]:
    """The nodes to which sets with these tokens go from ``nodes``, one array for each branch."""
    chosen = mix(nodes + np.uint64(1))
    position = (chosen % np.uint64(POSITIONS)).astype(np.int64)
    for _ in range(BRANCHES):
        yield mix(mix(nodes * np.uint64(POSITIONS) + position.astype(np.uint64)) ^ tokens[np.arange(len(nodes)), position])
        chosen = mix(chosen)
        position = (position + 1 + (chosen % np.uint64(POSITIONS - 1)).astype(np.int64)) % POSITIONS


def branch(open_nodes: DataFrame) -> DataFrame:
    """``node``, ``came`` (sets in the node before) and ``vertex`` of all sets, one level further down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tokens = np.frombuffer(b"".join(batch.column("value").to_pylist()), np.uint32).reshape(-1, POSITIONS)
                for nodes in children(batch.column("node").to_numpy().view(np.uint64), tokens):
                    yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column("n"), batch.column("vertex")], ["node", "came", "vertex"])

    return open_nodes.select("node", "n", "vertex", "value").mapInArrow(run, "node long, came long, vertex long")


def leaves(points: DataFrame) -> DataFrame:
    """``group`` and ``vertex`` of the nodes at which branching ends; nodes of the same sets count once."""
    open_nodes = points.withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(TREES)))).withColumn("node", F.col("node").cast("long"))
    open_nodes, ended = open_nodes.withColumn("n", F.lit(points.count()).cast("long")), None
    while True:
        rows = branch(open_nodes).checkpoint()
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.max("came").alias("came"), F.bit_xor(F.xxhash64("vertex")).alias("group")).filter("n > 1").checkpoint()
        done = (F.col("n") <= SMALL) | (F.col("n") > ALIKE * F.col("came"))
        once = nodes.filter(done).groupBy("group").agg(F.min("node").alias("node"))
        found = rows.join(once, "node").select("group", "vertex")
        ended = found if ended is None else ended.unionAll(found)
        further = nodes.filter(~done).select("node", "n")
        if further.isEmpty():
            return ended.distinct()
        open_nodes = rows.select("node", "vertex").join(further, "node").join(points, "vertex")


def similar_tokens(percent: int):
    """Pairs of sets that agree in so many tokens that they may be ``percent`` percent alike."""
    least = max(1, int(POSITIONS * (percent / 100 - SLACK)))

    def pairs(values: list[bytes]) -> Iterator[tuple[int, int]]:
        tokens, joined = np.frombuffer(b"".join(values), np.uint32).reshape(-1, POSITIONS), Joined(len(values))
        for a in range(len(values) - 1):
            apart = joined.apart(a)
            yield from joined.join(a, apart[(tokens[apart] == tokens[a]).sum(axis=1) >= least])

    return pairs


def similar_sets(size: int, percent: int):
    """Pairs of texts whose sets of shingles are ``percent`` percent alike."""
    def pairs(texts: list[str]) -> Iterator[tuple[int, int]]:
        sets, joined = shingle_sets(pa.array(texts, pa.string()), size), Joined(len(texts))
        sizes = np.array([len(s) for s in sets])
        of = np.concatenate([[0], np.cumsum(sizes)])
        members = np.unique(np.concatenate(sets), return_inverse=True)[1]
        mark = np.zeros(int(members.max()) + 1, np.int64)
        for a in range(len(texts) - 1):
            apart = joined.apart(a)
            apart = apart[(100 * sizes[apart] >= percent * sizes[a]) & (100 * sizes[a] >= percent * sizes[apart])]
            if not len(apart):
                continue
            own, n = members[of[a]:of[a + 1]], sizes[apart]
            starts = np.concatenate([[0], np.cumsum(n)[:-1]])
            mark[own] = 1
            common = np.add.reduceat(mark[members[np.repeat(of[apart] - starts, n) + np.arange(n.sum())]], starts)
            mark[own] = 0
            yield from joined.join(a, apart[100 * common >= percent * (sizes[a] + n - common)])

    return pairs


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents link when at least ``percent`` percent of their joint shingles of ``size`` words are common. ``component_id`` is the
    smallest id that a document reaches through links, its own included; the document of that id is ``kept``.

    Words are runs of anything but ASCII white space, A-Z without case; a text with fewer words than a shingle has one shingle
    of all its words. Null and wordless texts have none, are linked with nothing and are kept. Ids may have
    any type that has an order. Each row is a document of its own, even if its id repeats; a group without any id has none either, and is kept whole.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    kind = source.schema["id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = [s for s in sets if len(s)]
                tokens = iter(minwise_tokens(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(sizes), pa.array(set_numbers(sets), mask=sizes == 0),
                                                  pa.array([next(tokens).tobytes() if n else None for n in sizes.tolist()], pa.binary())],
                                                 ["id", "row", "size", "vertex", "value"])

    summary = source.mapInArrow(summarise, f"id {kind}, row long, size long, vertex long, value binary").checkpoint()
    sets = summary.filter("vertex is not null").groupBy("vertex").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.first("size").alias("size"), F.first("value").alias("value")).checkpoint()
    points = sets.select("vertex", "value")

    near = connected_components(links_within(leaves(points).withColumn("size", F.lit(1)), points, TILE_SETS, similar_tokens(percent)))
    near = near.withColumnRenamed("component", "group").join(sets.select("vertex", "row", "size"), "vertex").checkpoint()
    texts = source.select("row", F.col("text").alias("value")).join(near.select("row", "vertex"), "row").drop("row")
    component = connected_components(links_within(near.select("group", "vertex", "size"), texts, TILE_SHINGLES, similar_sets(size, percent)))

    named = sets.select("vertex", "id").join(component, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = summary.select("id", "size", "vertex").join(named.select("vertex", "component").join(first, "component"), "vertex", "left")
    smallest = F.when(F.col("vertex").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), smallest.alias("component_id"), F.col("id").eqNullSafe(smallest).alias("kept"))
