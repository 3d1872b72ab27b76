"""Collocations against a plain version of their definition, on small and odd rows (all texts are made up for the tests)."""

import collections
import random
import re

import pytest

from freightlens.llm import collocations


def expected(rows, longest, least, count):
    seen, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    chosen = {p: a for p, a in seen.items() if len(p[1]) > 1 and a >= least}
    gone = {(lang, words[i:i + n]) for (lang, words), a in chosen.items() for n in range(2, len(words)) for i in range(len(words) - n + 1)
            if 100 * a >= 50 * seen[lang, words[i:i + n]]}
    found = collections.defaultdict(list)
    for (lang, words), a in chosen.items():
        if (lang, words) not in gone:
            cuts = [(seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
            for lang in sorted(found) for rank, (score, a, phrase, l, r) in enumerate(sorted(found[lang])[:count], 1)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["a", "B", "é", "the", "x-y", "日", "\x1c", "New", "york", "city"]
    made = ["".join(draw.choices(words, [9, 3, 2, 6, 1, 1, 1, 2, 2, 2])[0] + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"])
                    for _ in range(draw.randint(0, 90))) for _ in range(150)]
    made += ["new york city " * 30, "." * 50, "x" * 5000 + " y", None, "", " "]
    return [(t, draw.choice(["en", "de", "und", None])) for t in made] + [("the end\r", "fr")] * 12


def found(spark, rows, **options):
    docs = spark.createDataFrame([(t, lang, "mine", 1) for t, lang in rows], "text string, lang string, phrase string, n int").repartition(4)
    return sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())


@pytest.mark.parametrize("options", [{}, {"longest": 4, "least": 2}, {"count": 5, "least": 3}, {"least": 2, "group_suffixes": 40}])
def test_equals_the_definition(spark, rows, options):
    want = expected(rows, options.get("longest", 3), options.get("least", 10), options.get("count", 2000))
    assert found(spark, rows, **options) == want


def test_texts_are_read_in_parts(rows):
    run = collocations.Run(collocations.pa.array([t for t, _ in rows]))
    counts = [collections.Counter(), collections.Counter()]
    for depth, counter in zip((3, 9), counts):  # 9 words leave 7 bits for a word, so parts are short
        for suffixes, n in run.suffixes(depth):
            for suffix, times in zip(suffixes[:, :3].tolist(), n.tolist()):
                counter[tuple(suffix)] += times
    assert counts[0] == counts[1]


def test_empty_tables(spark):
    assert found(spark, []) == found(spark, [(None, None)]) == found(spark, [("a b c", "en")]) == []
