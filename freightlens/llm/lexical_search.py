"""Rank all documents for each item of a query set by the words they share.

The score of a document is a sum over the item's terms of a weight (rare terms weigh more) times
an impact (how often the term occurs, for the document's length), both whole numbers. For many
items at once that is a matrix product: the documents of a tile by their impacts, times the
impacts' terms by the items' weights. Only terms of items have a row or column, so the matrices
are compact and the product runs in BLAS.

BLAS multiplies doubles, which hold whole numbers up to 2**53 exactly. Impacts stay below 2**20,
weights are cut into digits of ``DIGIT`` bits, and a tile has ``TILE_TERMS`` terms, so no partial
sum exceeds that bound and every score is exact.

Each task keeps the best documents of every item as it goes from tile to tile; documents of equal
score are told apart by id before any of them goes. Items are read in blocks of bounded size, so
the driver and the tasks never hold a large query set at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.columns import text_slices
from freightlens.llm.words import ALPHANUMERIC, Words, split

TILE_TERMS, TILE_SCORES = 1 << 11, 1 << 19
DIGIT = 22
#: Items that are compared with the documents at once, by number and bytes of text.
BLOCK_ITEMS, BLOCK_BYTES = 1024, 1 << 20


class QueryTerms:
    """The terms of a block of items: ``hashes`` ascending, and who holds which term how often."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids = list(dict.fromkeys(i for i, _ in items))
        number = {item: n for n, item in enumerate(self.ids)}
        words = split(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, lower=True)
        owner = np.repeat([number[i] for i, _ in items], np.diff(words.of)).astype(np.int64)
        self.hashes, term = np.unique(words.hashes, return_inverse=True)
        held = Counter(zip(term.tolist(), owner.tolist()))
        self.term, self.item = np.array(list(held), np.int64).reshape(-1, 2).T
        self.times = np.array(list(held.values()), np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of items, and of what number."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == hashes)
        return found, at[found]


def term_counts(words: Words, terms: QueryTerms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of occurrences, for each document and item term that meet."""
    found, term = terms.find(words.hashes)
    doc = np.searchsorted(words.of, found, "right") - 1
    pairs, times = np.unique(doc * max(1, len(terms.hashes)) + term, return_counts=True)
    return *np.divmod(pairs, max(1, len(terms.hashes))), times


class Scorer:
    """Exact scores of documents for the items of ``terms``."""

    def __init__(self, terms: QueryTerms, documents: int, length: int, holding: np.ndarray):
        self.terms, self.documents, self.length = terms, documents, length
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        self.weights = weight[terms.term] * terms.times

    def digits(self, first: int) -> Iterator[tuple[int, np.ndarray]]:
        """The weights of ``TILE_TERMS`` terms from ``first`` by item, as matrices of digits and their shifts."""
        inside = (self.terms.term >= first) & (self.terms.term < first + TILE_TERMS)
        term, item, weights = self.terms.term[inside] - first, self.terms.item[inside], self.weights[inside]
        shift = 0
        while weights.any():
            tile = np.zeros((TILE_TERMS, len(self.terms.ids)))
            tile[term, item] = weights & ((1 << DIGIT) - 1)
            yield shift, tile
            weights, shift = weights >> DIGIT, shift + DIGIT

    def score(self, words: Words) -> np.ndarray:
        """A row for each document, a column for each item."""
        doc, term, times = term_counts(words, self.terms)
        # in Python's integers: the product may pass 64 bits
        slack = np.array([25 + 75 * n * self.documents // max(1, self.length) for n in np.diff(words.of).tolist()], np.int64)
        impact = (1_000_000_000 * times) // (1000 * times + 8 * slack[doc])
        scores = np.zeros((len(slack), len(self.terms.ids)), np.int64)
        for first in range(0, len(self.terms.hashes), TILE_TERMS):
            inside = (term >= first) & (term < first + TILE_TERMS)
            if not inside.any():
                continue
            impacts = np.zeros((len(slack), TILE_TERMS))
            impacts[doc[inside], term[inside] - first] = impact[inside]
            for shift, weights in self.digits(first):
                scores += (impacts @ weights).astype(np.int64) << shift
        return scores


class Best:
    """The ``count`` best documents of each item so far."""

    def __init__(self, items: int, count: int):
        self.count, self.floor = count, np.ones(items, np.int64)
        self.item, self.doc, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores; all that equal the last place so far are compared by id."""
        row, item = np.nonzero(scores >= self.floor)
        item, doc, score = (np.concatenate(p) for p in ((self.item, item), (self.doc, docs[row]), (self.scores, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.count
        self.item, self.doc, self.scores = item[keep], doc[keep], score[keep]
        last = place == self.count - 1
        self.floor[item[last]] = score[last]


def tiles(part: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(part), rows):
        yield part.slice(start, rows)


def rank_block(docs: DataFrame, items: list[tuple[object, str | None]], count: int, item_type: str) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the best documents of each task for each item."""
    terms = QueryTerms(items)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms.hashes), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split(part.column("text"), ALPHANUMERIC, lower=True)
                holding += np.bincount(term_counts(words, terms)[1], minlength=len(holding))
                documents, length = documents + int((np.diff(words.of) > 0).sum()), length + len(words.hashes)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some.tolist()], pa.int64()), pa.array([documents, length, *holding[some].tolist()], pa.int64())], ["term", "n"])

    # one row for each term of the block at most
    known = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(measure, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    holding = np.array([known.get(t, 0) for t in range(len(terms.hashes))], np.int64)
    scorer = Scorer(terms, known.get(-2, 0), known.get(-1, 0), holding)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(terms.ids), count)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for tile in tiles(part, max(1, TILE_SCORES // max(TILE_TERMS, len(terms.ids)))):
                    best.add(tile.column("doc_id").to_numpy(), scorer.score(split(tile.column("text"), ALPHANUMERIC, lower=True)))
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.scores)], ["item", "doc_id", "score"])

    found = docs.filter("doc_id is not null").mapInArrow(rank, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(terms.ids)), f"item long, item_id {item_type}")
    return found.join(F.broadcast(names), "item").drop("item")


def top_documents(docs: DataFrame, items: DataFrame, count: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", block_items: int = BLOCK_ITEMS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``count`` best documents of each item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z without case. Only
    scores above 0 count; equal scores rank by ascending id. Null and empty texts have no terms: such documents are never
    found, and such items find nothing. ``doc_id`` is a whole number; a document without one
    counts in the statistics but cannot be named. Rows that share an id are documents of their own, and each may have a rank. Different texts under one
    item id (null is one) are one item with all their terms; repeated rows of an item count once.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = 1 + max(size[0] // block_items, (size[1] or 0) // block_bytes)
    kind = items.schema["item_id"].dataType.simpleString()
    parts = []
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = rank_block(docs, [tuple(r) for r in chosen], count, kind)
        parts.append(found.checkpoint() if blocks > 1 else found)  # a stored result holds no items
    found = reduce(DataFrame.unionAll, parts)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
