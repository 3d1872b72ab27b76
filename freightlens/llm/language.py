"""Identify the language of texts by unigram pieces summed over all segmentations.

A public tokenizer's vocabulary is the fixed set of pieces. Each language has
a probability for each piece. A word's probability in a language is the sum,
over every way to cut the word into pieces, of the product of the pieces'
probabilities; the forward algorithm computes it without listing the ways. The
language under which a text's words are most probable wins.

The probabilities are learnt by expectation maximisation from at most
``docs_per_language`` labelled documents of each language, those with the
smallest hash of their id. That bound is the model's only sample; every
text is then scored whole.

A text without letters, an empty one and a null one are ``UNDETERMINED`` with
score 0. Equally probable languages resolve to the first in order of name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.columns import annotate, struct
from freightlens.llm.memo import Memo

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Probability of a letter that no piece of a language covers.
UNSEEN = 1e-7


def pieces_of(model: bytes) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model's file, without their space marks."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    names = (source.id_to_piece(i).lstrip("▁").lower() for i in range(source.get_piece_size()))
    return sorted({n for n in names if LETTERS.fullmatch(n)})


def has_letter(run: str) -> bool:
    """False for a run of numerals such as ``½`` or ``Ⅷ``, which regular expressions take for letters."""
    return any(map(str.isalpha, run))


class Lattice:
    """Which pieces can end at each letter of many words."""

    def __init__(self, pieces: list[str]):
        self.tables = {}
        for n in sorted({len(p) for p in pieces}):
            ids = [i for i, p in enumerate(pieces) if len(p) == n]
            keys = self.keys(self.letters([pieces[i] for i in ids]), n)[:, 0]
            order = np.argsort(keys)
            self.tables[n] = keys[order], np.array(ids)[order]

    @staticmethod
    def letters(words: list[str]) -> np.ndarray:
        """Code points, a row for each word, 0 beyond its end."""
        return np.array(words, f"U{max(map(len, words))}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)

    @staticmethod
    def keys(letters: np.ndarray, n: int) -> np.ndarray:
        """A key for each run of ``n`` letters."""
        out = letters[:, :letters.shape[1] - n + 1]
        for i in range(1, n):
            out = out * np.uint64(0x9E3779B97F4A7C15) + letters[:, i:letters.shape[1] - n + 1 + i]
        return out

    def arcs(self, letters: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length, the piece that starts at each letter; -1 where none does."""
        out = {}
        for n, (keys, ids) in self.tables.items():
            if n <= letters.shape[1]:
                found = self.keys(letters, n)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                out[n] = np.where(keys[at] == found, ids[at], -1)
        return out


def forward(letters: np.ndarray, arcs: dict[int, np.ndarray], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word's first i letters, by language: values of shape (i, word, language) and their log scales.

    ``chances`` has a row for each piece and a last one of zeros for "no
    piece". Values are rescaled as they shrink, so words may have any length.
    """
    words, size = letters.shape
    value = np.zeros((size + 1, words, chances.shape[1]))
    scale = np.zeros((size + 1, words))
    value[0] = 1
    for end in range(1, size + 1):
        total = np.zeros_like(value[0])
        for n, ids in arcs.items():
            if n <= end:
                chance = chances[ids[:, end - n]]
                if n == 1:
                    chance = np.maximum(chance, UNSEEN)
                total += value[end - n] * np.exp(scale[end - n] - scale[end - 1])[:, None] * chance
        top = total.max(axis=1)
        value[end], scale[end] = total / top[:, None], scale[end - 1] + np.log(top)
    return value, scale


def batches(words: Iterable[str], cells: int = 400_000) -> Iterator[list[str]]:
    """Words of like length together, few enough for one array."""
    held: list[str] = []
    for word in sorted(words, key=len):
        if held and (len(held) + 1) * len(word) > cells or held and len(word) > 1.5 * len(held[0]) + 2:
            yield held
            held = []
        held.append(word)
    if held:
        yield held


class LanguageModel:
    """Piece probabilities by language, and the scores they give to words and texts."""

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances

    @classmethod
    def fit(cls, pieces: list[str], words: dict[str, Counter], rounds: int = 3) -> LanguageModel:
        """Learn from each language's word counts: expected piece counts under the last probabilities, again and again."""
        lattice, languages = Lattice(pieces), sorted(words)
        chances = np.zeros((len(pieces) + 1, len(languages)))
        for k, language in enumerate(languages):
            chance = np.full((len(pieces) + 1, 1), 1 / len(pieces))
            chance[-1] = 0
            for _ in range(rounds):
                expected = np.zeros(len(pieces) + 1)
                for group in batches(words[language]):
                    cls._expect(group, words[language], lattice, chance, expected)
                expected[-1] = 0
                chance = (expected / max(expected.sum(), 1e-300))[:, None]
            chances[:, k] = chance[:, 0]
        return cls(pieces, languages, chances)

    @staticmethod
    def _expect(group: list[str], counts: Counter, lattice: Lattice, chance: np.ndarray, expected: np.ndarray) -> None:
        letters = Lattice.letters(group)
        lengths = np.array([len(w) for w in group])
        arcs, rows = lattice.arcs(letters), np.arange(len(group))
        value, scale = forward(letters, arcs, chance)
        weight = np.array([counts[w] for w in group], float)
        after = np.zeros((letters.shape[1] + 1, len(group)))  # share of the word's probability that passes each cut
        after[lengths, rows] = weight
        for end in range(letters.shape[1], 0, -1):
            here = value[end, :, 0]
            for n, ids in arcs.items():
                if n <= end:
                    step = chance[ids[:, end - n], 0]
                    step = np.maximum(step, UNSEEN) if n == 1 else step
                    share = after[end] * value[end - n, :, 0] * np.exp(scale[end - n] - scale[end]) * step / here
                    after[end - n] += share
                    np.add.at(expected, ids[:, end - n], share)

    def word_scores(self, words: list[str]) -> list[np.ndarray]:
        """Log-probability of each word in each language."""
        lattice, out = self.lattice, {}
        for group in batches(words):
            letters = Lattice.letters(group)
            value, scale = forward(letters, lattice.arcs(letters), self.chances)
            lengths, rows = np.array([len(w) for w in group]), np.arange(len(group))
            out.update(zip(group, np.log(np.maximum(value[lengths, rows], 1e-300)) + scale[lengths, rows][:, None]))
        return [out[w] for w in words]

    @property
    def lattice(self) -> Lattice:
        if "_lattice" not in self.__dict__:
            self._lattice = Lattice(self.pieces)
        return self._lattice

    def judge(self, words_held: int = 300_000, learnt_only: bool = False):
        """A function from texts to their languages and scores, with a memory for so many words.

        With ``learnt_only``, a text is undetermined if no letter of it is in a piece that any language has.
        """
        learnt = {c for piece, chance in zip(self.pieces, self.chances) if chance.any() for c in piece}
        table, names = np.zeros((0, len(self.languages))), np.array([*self.languages, UNDETERMINED])
        memo = Memo(lambda words: range(0), words_held)

        def solve(words: list[str]) -> range:
            nonlocal table
            first = len(table) if memo.known else 0
            table = np.concatenate([table[:first], np.array(self.word_scores(words)).reshape(-1, len(self.languages))])
            return range(first, len(table))

        memo.solve = solve

        def say(texts: pa.Array) -> pa.StructArray:
            words = [LETTERS.findall(t.lower()) if t else [] for t in texts.to_pylist()]
            known = memo.of(words)
            total = np.array([table[list(map(known.__getitem__, w))].sum(axis=0) if w else np.zeros(len(self.languages))
                              for w in words]).reshape(len(words), -1)
            best = total.argmax(axis=1) if self.languages else np.zeros(len(words), int)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if self.languages else 0
            empty = np.array([all(map(learnt.isdisjoint, w)) if learnt_only else not any(map(has_letter, w)) for w in words], bool) | (not self.languages)
            return struct(lang=names[np.where(empty, len(self.languages), best)].tolist(),
                          score=np.where(empty, 0.0, chance))

        return say


def learn(docs: DataFrame, pieces: list[str], docs_per_language: int = 200, doc_id: str = "doc_id",
          text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to the labelled rows of ``docs``; rows without a label or a text are passed over."""
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        "lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= docs_per_language)
    sample = labelled.join(F.broadcast(chosen.select("id").distinct()), "id")  # at most docs_per_language ids a language
    words: dict[str, Counter] = {}
    counted = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).groupBy("lang", "word").count()
    for row in counted.collect():
        for word in LETTERS.findall(row["word"]):
            words.setdefault(row["lang"], Counter())[word] += row["count"]
    return LanguageModel.fit(pieces, words)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language",
             words_held: int = 300_000, learnt_only: bool = False) -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and its probability ``score`` among the model's languages.

    With ``learnt_only``, texts in letters that the model has not learnt are ``UNDETERMINED`` too.
    """
    return annotate(docs, lambda: model.judge(words_held, learnt_only), "lang string, score double", text, into)
