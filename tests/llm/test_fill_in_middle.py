"""Fill-in-the-middle texts against a plain regular expression, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from paddock.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """The same by definition: all tokens as a list."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd white space, shared passages, marks, long runs of one character."""
    pick = random.Random(3)
    passage = " ".join("".join(pick.choices("abcdeé你", k=pick.randint(1, 9))) for _ in range(900))
    found = [None, "", " ", "\n \t", "a", " a", "a ", "x<P>y", "<S", "a" * 200_000, " " * 70_000 + "b", "<P z> " * 9_000]
    for _ in range(150):
        words = pick.choices(["a", "bb", "naïve", "你好", "🙂", "<M", ">", " "], k=pick.randint(0, 400))
        text = "".join(word + pick.choice([" ", "  ", "\n", "\t \r\n", "", " "]) for word in words)
        found.append(text + pick.choice(["", passage, passage[700:4000] + text]))
    return found


def test_same_cuts_as_a_list_of_tokens(spark, texts):
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(None, "one two three", 0), (7, "a b c d e", 1), (7, "a b c d e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    made = fim.fill_in_middle(docs)
    made = made.withColumn("restored", fim.restore(made["output"], made["form"])).collect()
    assert len(made) == len(rows)
    for (doc_id, text, _), row in zip(rows, made, strict=True):
        assert tuple(row)[1:6] == expected(doc_id, text), doc_id
        assert row.restored == (text or "")
    assert {row.form for row in made} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def test_chunks_of_a_shared_passage_are_the_same_in_every_text():
    pick = random.Random(8)
    passage, other = (bytes(pick.choices(b"abcdefgh \n", k=20_000)) for _ in range(2))

    def chunks(text):
        ends = fim.chunk_ends(text)
        return {text[a:b] for a, b in zip([0, *ends], ends, strict=False)}

    alone, inside = chunks(passage), chunks(other[:777] + passage + other)
    assert len(alone & inside) >= len(alone) - 4


def test_forgetting_chunks_changes_nothing(texts):
    small, large = fim.Chunks(memory=500), fim.Chunks()
    for text in (text.encode() for text in texts if text):
        a, b = fim.Tokens(text, small), fim.Tokens(text, large)
        assert [a.end(k) for k in range(a.n + 1)][::97] == [b.end(k) for k in range(b.n + 1)][::97]
