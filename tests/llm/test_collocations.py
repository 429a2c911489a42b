"""Collocations against counting every phrase as a list of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import collocations as col


def expected(rows, longest, least, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(words[i : i + size] for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + size] for q, b in often.items() for size in range(2, len(q)) for i in range(len(q) - size + 1) if b >= f[q[i : i + size]]
        }
        scored = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences with set phrases, odd white space and words of punctuation or other scripts."""
    pick = random.Random(12)
    words = ["the", "The", "of", "É", "é", "你好", "x y", "\x00", "don't", "(a)", "state", "art", "b" * 300]
    phrases = ["New  York\tCity", "state of the art", "of of of", "as well as", "a b c d e f g"]
    found = [(None, None), ("en", None), (None, ""), ("fr", " \t\n.,"), ("de", "one"), ("de", "one")]
    for _ in range(700):
        parts = [pick.choice(words) if pick.random() < 0.7 else pick.choice(phrases) for _ in range(pick.randint(0, 60))]
        text = "".join(part + pick.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "?!"]) for part in parts)
        found.append((pick.choice(["en", "en", "fr", None]), text))
    return found


@pytest.mark.parametrize("longest, least, top, options", [(5, 20, 2000, {}), (3, 100, 7, {"block_words": 500, "bits": 8})])
def test_same_phrases_as_counting_them_all(spark, rows, longest, least, top, options):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    found = col.collocations(docs, longest, least, top, **options)
    wanted = expected(rows, longest, least, top)
    assert sorted(map(tuple, found.collect())) == wanted
    assert len(wanted) > 15


def test_a_collision_of_fingerprints_changes_no_count(monkeypatch):
    monkeypatch.setattr(col, "mixed", lambda x: x % 5)
    block = col.Block("en")
    block.add(b"a b c a b d, a b c d d d")
    block.seal()
    at = block.runs(2)
    found = {tuple(block.names[w] for w in block.words[i : i + 2]): n for i, n in col.same_phrases(block, at, 2)}
    assert found == {(b"a", b"b"): 3, (b"b", b"c"): 2, (b"c", b"a"): 1, (b"b", b"d"): 1, (b"c", b"d"): 1, (b"d", b"d"): 2}


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3 * 10**14 + 7, 10**16 + 1, 10**15 + 9, 10**15 + 21
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(col.score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def test_an_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert col.collocations(docs.where(F.lit(False))).count() == 0
