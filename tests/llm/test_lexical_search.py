"""Ranked search against a plain version of its score, on small and odd rows (all texts are made up for the tests)."""

import collections
import math
import random
import re

import pytest

from freightlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, count):
    """Rows (item, rank, document, score), by the definition of the score."""
    words = [(i, terms_of(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    holding = collections.Counter(t for _, w in words for t in set(w))
    rows = set()
    for item in {i for i, _ in items}:
        wanted = collections.Counter(t for i, text in set(items) if i == item for t in terms_of(text))
        scores = []
        for doc, w in words:
            m = 25 + 75 * len(w) * n_docs // total if total else 0
            times = collections.Counter(w)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * m))
                        for t, n in wanted.items() if times[t])
            scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:count], 1)}
    return rows


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(7)
    made = [" ".join("".join(draw.choice("aBé1") for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    return [*enumerate([*made, *made[:40] * 3, None, "", "--", "x_y-Z" * 3000]), (None, "ab ab")]


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    rows = lexical_search.top_documents(docs, spark.createDataFrame(items, "item_id string, text string"), **options).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


ITEMS = [("a", "ab AB é1, b"), ("b", "x y z"), ("c", None), ("d", ""), ("e", "unseen"), (None, "a a a"), ("f", "1"), ("f", "é"), ("f", "é")]


@pytest.mark.parametrize("options", [{}, {"block_items": 2}, {"block_bytes": 10}])
def test_equals_the_definition(spark, docs, options):
    assert found(spark, docs, ITEMS, count=7, **options) == ranked(docs, ITEMS, 7)


def test_scores_beyond_a_digit_are_exact(spark, docs):
    items = [("long", "ab " * 40_001 + "b1 " * 7)]
    assert found(spark, docs, items, count=20) == ranked(docs, items, 20)


def test_many_terms_need_several_tiles(spark):
    docs = [(i, " ".join(f"w{j}" for j in range(i, 5000, i + 1))) for i in range(40)]
    items = [("all", " ".join(f"w{j}" for j in range(5000)))]
    assert found(spark, docs, items, count=10) == ranked(docs, items, 10)


def test_empty_tables(spark, docs):
    assert found(spark, [], ITEMS) == found(spark, docs, []) == found(spark, [(1, None)], ITEMS) == set()
