"""Score documents by masked pseudo-likelihood: how well each token follows from the tokens on both its sides.

Tokens are words. The most frequent words of the corpus have a number each; all others
share ``RARE`` numbers by hash. A small network reads the two tokens before and the two
after a masked place and predicts the number there, one digit to the
base ``BASE`` after the other, so a prediction costs two short softmaxes instead of one
over the whole vocabulary. A word's probability is that of its number times the word's share
of all occurrences of that number in the corpus, so every counted word has a probability of its own, and together
they have no more than 1. A document's score is the sum of the
log-probabilities of all its tokens, each masked in turn.

The counts behind the shares grow with the corpus's vocabulary: scoring tasks hold 12 bytes for each word that occurs more than once.

Training predicts every token of every document. Each task starts from the same weights
and descends over its rows; Spark then averages the tasks' weights,
in pieces. A row of weights that belongs to one number counts by the predictions that changed it, so what one task
learns of words that no other task meets is kept whole; weights that every prediction changes count by all of a task's predictions. Only the average, of
fixed size, comes to the driver.

Null, empty and wordless texts have 0 tokens, a sum of 0 and a null mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import annotate, struct, text_slices
from freightlens.llm.words import NOT_SPACE, Words, split

BASE = 64
RARE = 1024
WIDTH = 16
SIDES = (-2, -1, 1, 2)
BATCH = 4096


class Vocabulary:
    """Numbers of words by hash, and the words' shares of them. 0 stands for the places beyond a text's ends.

    ``repeated`` are the hashes of words with a count above 1 in ``counts``; other words count as 1.
    ``totals`` has the occurrences of each shared number.
    """

    def __init__(self, frequent: np.ndarray, repeated: np.ndarray = np.zeros(0, np.uint64), counts: np.ndarray = np.zeros(0),
                 totals: np.ndarray = np.ones(RARE)):
        self.hashes = np.sort(frequent)
        order = np.argsort(repeated)
        self.repeated, self.log_counts = repeated[order], np.log(counts[order]).astype(np.float32)
        self.log_totals = np.log(np.maximum(totals, 1))

    def log_shares(self, hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Log of each word's share of the occurrences of its number: 0 for words with a number of their own."""
        out = np.zeros(len(hashes))
        shared = np.flatnonzero(numbers <= RARE)
        words = hashes[shared]
        out[shared] = -self.log_totals[numbers[shared] - 1]
        if len(self.repeated):
            at = np.minimum(np.searchsorted(self.repeated, words), len(self.repeated) - 1)
            out[shared] += np.where(self.repeated[at] == words, self.log_counts[at], 0)
        return out

    def number(self, hashes: np.ndarray) -> np.ndarray:
        rare = 1 + (hashes % np.uint64(RARE)).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, 1 + RARE + at, rare)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Numbers of all tokens with two empty places around each text, the tokens' places, and the words themselves."""
        words = split(texts, NOT_SPACE, lower=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.of))
        places = np.arange(len(words.starts)) + 2 * (owner + 1)
        numbers = np.zeros(len(words.starts) + 2 * len(texts) + 2, np.int64)
        numbers[places] = self.number(words.hashes)
        return numbers, places, words


class WindowNetwork:
    """Weights, predictions and training steps."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        if weights is None:
            draw = np.random.default_rng(11)
            shapes = {"side": (len(SIDES), BASE * BASE, WIDTH), "first": (WIDTH, BASE), "first_bias": (BASE,),
                      "given": (BASE, WIDTH), "second": (WIDTH, BASE), "second_bias": (BASE, BASE)}
            weights = {k: (draw.normal(0, 0.1, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self.weights = weights
        self.squares = {k: np.full_like(w, 1e-3) for k, w in weights.items()}

    @staticmethod
    def log_softmax(x: np.ndarray) -> np.ndarray:
        x = x - x.max(axis=1, keepdims=True)
        return x - np.log(np.exp(x).sum(axis=1, keepdims=True))

    def forward(self, numbers: np.ndarray, places: np.ndarray):
        w = self.weights
        around = [numbers[places + s] for s in SIDES]
        total = sum(w["side"][i][n] for i, n in enumerate(around))
        high, low = np.divmod(numbers[places], BASE)
        one, two = np.tanh(total), np.tanh(total + w["given"][high])
        return around, high, low, one, two, self.log_softmax(one @ w["first"] + w["first_bias"]), \
            self.log_softmax(two @ w["second"] + w["second_bias"][high])

    def log_probabilities(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the token at each place, given its neighbours."""
        out = np.empty(len(places))
        for i in range(0, len(places), BATCH):
            _, high, low, _, _, first, second = self.forward(numbers, places[i:i + BATCH])
            rows = np.arange(len(high))
            out[i:i + BATCH] = first[rows, high] + second[rows, low]
        return out

    def gradients(self, numbers: np.ndarray, places: np.ndarray) -> dict[str, tuple]:
        """Of the mean negative log-probability, as ``(rows, values)`` of each weight; rows is ... for all."""
        w, rows = self.weights, np.arange(len(places))
        around, high, low, one, two, first, second = self.forward(numbers, places)
        first, second = np.exp(first), np.exp(second)
        first[rows, high] -= 1
        second[rows, low] -= 1
        first /= len(rows)
        second /= len(rows)
        into_two = second @ w["second"].T * (1 - two ** 2)
        into = first @ w["first"].T * (1 - one ** 2) + into_two
        return {"first": (..., one.T @ first), "first_bias": (..., first.sum(axis=0)), "second": (..., two.T @ second),
                "given": summed(high, into_two), "second_bias": summed(high, second)} | {
                    ("side", i): summed(n, into) for i, n in enumerate(around)}

    def step(self, numbers: np.ndarray, places: np.ndarray, rate: float = 0.1) -> None:
        """Descend by gradients over the root of their summed squares."""
        for name, (rows, slope) in self.gradients(numbers, places).items():
            weight, square = ((x[name[0]][name[1]] if isinstance(name, tuple) else x[name]) for x in (self.weights, self.squares))
            square[rows] += (slope * len(places) ** 0.5) ** 2
            weight[rows] -= rate * slope * len(places) ** 0.5 / np.sqrt(square[rows])


    def predictions(self, numbers: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
        """How many of the predictions at ``places`` change each row of each weight."""
        high = np.bincount(numbers[places] // BASE, minlength=BASE)
        out = {k: np.full(w.shape[:-1], len(places)) for k, w in self.weights.items()}
        return out | {"given": high, "second_bias": high, "side": np.array([np.bincount(numbers[places + s], minlength=BASE * BASE) for s in SIDES])}


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the sums of their values."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # numbers are below BASE ** 2, and short integers sort fastest
    rows = rows[order]
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[firsts], np.add.reduceat(values[order], firsts)


def learn_vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """The words of all documents; of equally frequent ones, those with the smaller hash come first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                words, counts = np.unique(split(part.column(text), NOT_SPACE, lower=True).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    number = F.col("word").bitwiseAND(F.lit(RARE - 1))
    totals = np.zeros(RARE)
    for row in counts.groupBy(number.alias("number")).agg(F.sum("n").alias("n")).collect():
        totals[row["number"]] = row["n"]
    top = counts.orderBy(F.desc("n"), "word").limit(BASE * BASE - RARE - 1).collect()
    frequent = np.array([r["word"] for r in top], np.int64)
    np.subtract.at(totals, frequent & (RARE - 1), [r["n"] for r in top])
    repeated = counts.filter("n > 1").toArrow()
    return Vocabulary(frequent.view(np.uint64), repeated["word"].to_numpy().view(np.uint64), repeated["n"].to_numpy(), totals)


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 1, text: str = "text") -> WindowNetwork:
    """A network trained on every token of every document, ``rounds`` times over."""
    network, vocabulary = WindowNetwork(), Vocabulary(vocabulary.hashes)  # training needs the numbers only
    for _ in range(rounds):
        network = _averaged(docs.select(text), vocabulary, network, text)
    return network


def _averaged(docs: DataFrame, vocabulary: Vocabulary, start: WindowNetwork, text: str) -> WindowNetwork:
    names, piece = list(start.weights), 1 << 14

    def flattened(values: dict[str, np.ndarray]) -> list[bytes]:
        flat = np.concatenate([np.broadcast_to(values[k], start.weights[k].shape).ravel() for k in names]).astype(np.float32)
        return [flat[i:i + piece].tobytes() for i in range(0, len(flat), piece)]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork({k: w.copy() for k, w in start.weights.items()})
        seen = {k: np.zeros(w.shape[:-1], np.int64) for k, w in start.weights.items()}
        for batch in batches:
            for part in text_slices(batch, text):
                numbers, places, _ = vocabulary.read(part.column(text))
                for i in range(0, len(places), BATCH // 4):
                    network.step(numbers, places[i:i + BATCH // 4])
                for name, n in network.predictions(numbers, places).items():
                    seen[name] = seen[name] + n
        if seen["first"].any():
            pieces, counts = flattened(network.weights), flattened({k: n[..., None] for k, n in seen.items()})
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(counts, pa.binary()),
                                              pa.array(pieces, pa.binary())], ["piece", "seen", "weights"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for i, seen, weights in zip(*(c.to_pylist() for c in batch.columns)):
                seen, weights = (np.frombuffer(x, np.float32).astype(float) for x in (seen, weights))
                held = totals.setdefault(i, [0.0, 0.0, weights])
                held[0] = held[0] + seen
                held[1] = held[1] + seen * weights
        means = [np.where(n > 0, t / np.maximum(n, 1), unmet).astype(np.float32).tobytes() for n, t, unmet in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(means, pa.binary())], ["piece", "weights"])

    rows = docs.mapInArrow(descend, "piece int, seen binary, weights binary").repartition("piece").mapInArrow(
        mean, "piece int, weights binary").collect()
    if not rows:
        return start
    flat = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(rows)), np.float32)
    ends = np.cumsum([start.weights[k].size for k in names])[:-1]
    return WindowNetwork({k: w.reshape(start.weights[k].shape).copy() for k, w in zip(names, np.split(flat, ends))})


def score(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, text: str = "text", into: str = "likelihood") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_tokens``, the sum ``log_likelihood`` and its ``mean`` a token."""
    def say(texts: pa.Array) -> pa.StructArray:
        numbers, places, words = vocabulary.read(texts)
        chances = network.log_probabilities(numbers, places) + vocabulary.log_shares(words.hashes, numbers[places])
        total = np.concatenate([[0], np.cumsum(chances)])
        n, sums = np.diff(words.of).astype(np.int64), np.diff(total[words.of])
        return struct(n_tokens=n, log_likelihood=sums, mean=pa.array(sums / np.maximum(n, 1), mask=n == 0))

    return annotate(docs, lambda: say, "n_tokens long, log_likelihood double, mean double", text, into)
