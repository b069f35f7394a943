"""Collocations against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelhouse.llm import collocations as module
from reelhouse.llm.collocations import collocations

SCHEMA = "doc_id bigint, text string, lang string, n bigint, word string, key string"
LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})


def _rows():
    rng = random.Random(5)
    words = [*"abcdefgh", "Été", "The", "new"]
    rows = [(None, None), ("", "en"), (" \t\n.", "en"), ("Stop", ""), ("a b. a b, a\tb!a b\na b", "en")]
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randint(1, 60))]
        text.insert(rng.randrange(len(text) + 1), "New York City" if i % 3 else "New York,")
        rows.append((rng.choice([" ", "  "]).join(text), rng.choice(["en", "de", None, ""])))
    return [*rows, ("x y " * 20_000, "de"), rows[-1], rows[-1]]


def _expected(rows, least, first, percent):
    out = []
    by_lang = {}
    for text, lang in rows:
        by_lang.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang, texts in by_lang.items():
        f = Counter()
        for text in texts:
            for piece in re.split("[.,;:!?\x0a-\x0d]", text.translate(LOWER)):
                w = re.findall("[^\x20\x09]+", piece)
                f.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * m >= percent * a for q, m in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])]
    return sorted(out)


@pytest.mark.parametrize(("least", "first", "percent"), [(10, 2000, 50), (2, 15, 90), (1, 7, 50)])
def test_collocations_match_plain_counting(spark, monkeypatch, least, first, percent):
    monkeypatch.setattr(module, "_HELD", 50)
    rows = _rows()
    docs = spark.createDataFrame([(1, t, lang, 1, "w", "k") for t, lang in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in collocations(docs, least, first, percent).collect())
    assert found == _expected(rows, least, first, percent)


def test_words_that_spell_a_language_code(spark):
    rows = [("en de x de en y", "en"), ("en de x en", "de"), ("de en y und de", None), ("en de z", "de")] * 6
    docs = spark.createDataFrame([(1, t, lang, 1, "w", "k") for t, lang in rows], SCHEMA)
    assert sorted(tuple(r) for r in collocations(docs, 2, 50, 101).collect()) == _expected(rows, 2, 50, 101)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
