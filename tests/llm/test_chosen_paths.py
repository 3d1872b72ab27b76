"""The similarity join against a comparison of all pairs, on small and odd rows (all texts are made up for the tests)."""

import random
import re

import numpy as np
import pytest

from freightlens.llm import chosen_paths


def groups(rows, size, percent):
    """Shingles, smallest reachable id, and whether it is the row's own, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for r, (doc, _) in zip(root, rows):
        least[r] = min((i for i in (least.get(r), doc) if i is not None), default=None)
    return sorted((str(doc), len(s), str(least[r]), doc == least[r]) for (doc, _), s, r in zip(rows, sets, root))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abCé") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    made = [[word() for _ in range(draw.randint(0, 90))] for _ in range(60)]
    near = [w[:i] + ["new"] + w[i + 1:] for w in made[:30] for i in (0, len(w) // 2, len(w) - 1) if len(w) > 30]
    sharing = [passage + " " + " ".join(word() for _ in range(40)) for _ in range(60)]
    alike = [" ".join(w for i, w in enumerate(passage.split()) if i != n) for n in range(40)]
    return [*map(" ".join, made + near), *sharing, *alike, *sharing[:9], None, "", " \n ", "x", "X", "word " * 5000]


def found(spark, rows, kind="long", **options):
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], f"doc_id {kind}, text string, vertex int").repartition(3)
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"]), r["kept"]) for r in chosen_paths.similar_documents(docs, **options).collect())


def test_equals_comparing_all_pairs(spark, texts):
    rows = list(enumerate(texts))
    assert found(spark, rows, size=3, percent=85) == groups(rows, 3, 85)


def test_large_nodes_branch_and_large_groups_are_cut(spark, texts, monkeypatch):
    for name, value in {"SMALL": 4, "TILE_SETS": 8, "TILE_SHINGLES": 300}.items():
        monkeypatch.setattr(chosen_paths, name, value)
    rows = list(enumerate(texts))
    assert found(spark, rows, size=3, percent=85) == groups(rows, 3, 85)


def test_ids_may_be_text_missing_or_repeated(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [("k", a), ("m", a), ("k", b), (None, b), (None, c), (None, c), (None, None), ("z", "")]
    assert found(spark, rows, "string") == groups(rows, 5, 80)


def test_tokens_agree_as_often_as_sets_are_alike():
    numbers = np.random.default_rng(1).integers(0, 2**63, (200, 300), dtype=np.uint64)
    tokens = chosen_paths.minwise_tokens([s for n in numbers for s in (n[:280], n[20:])])  # 260 of 300 are common
    assert np.mean(tokens[::2] == tokens[1::2]) == pytest.approx(260 / 300, abs=0.01)


def test_empty_table(spark):
    assert found(spark, []) == []
