"""SimHash groups against fingerprints and links worked out one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from paddock.llm import simhash


def expected_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints, radius=3):
    """The index of the first member of each one's group, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_prints(pick, centres, members):
    """Made-up fingerprints: some chains of near ones, some just too far apart."""
    found = []
    for _ in range(centres):
        bits = pick.getrandbits(64)
        for _ in range(pick.randint(1, members)):
            found.append(bits)
            for bit in pick.sample(range(64), pick.choice([0, 1, 3, 3, 4, 5])):
                bits ^= 1 << bit
    pick.shuffle(found)
    return found


def test_tiles_find_every_link_and_no_other():
    for seed in range(20):
        prints = near_prints(random.Random(seed), centres=25, members=12)
        found = simhash.tiled_links(np.array(prints, dtype=np.uint64), tile=16)
        assert found.tolist() == expected_groups(prints)


@pytest.mark.parametrize("part", [simhash.PART, 2])
def test_documents_are_grouped_as_by_comparing_all_pairs(spark, part):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefg", k=pick.randint(2, 7))) for _ in range(300)]
    texts = [None, "", " \n", "one", "ONE", "É é", "two words", "Two \t words"]
    for size in (3, 4, 40, 400, 3_000):
        for _ in range(12):
            text = pick.choices(words, k=size)
            for _ in range(pick.randint(1, 4)):
                texts.append(" ".join(text))
                text[pick.randrange(size)] = pick.choice(words)
    ids = pick.sample(range(1000), len(texts))
    rows = [(i, text, 5) for i, text in zip(ids, texts, strict=True)] + [(ids[9], texts[9], 5), (None, texts[50], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    prints = [expected_fingerprint(text) for _, text, _ in rows]
    group = expected_groups(prints)
    smallest = {g: min(row[0] for row, other in zip(rows, group, strict=True) if other == g and row[0] is not None) for g in group}
    wanted = sorted(((row[0], f"{p:016x}", smallest[g]) for row, p, g in zip(rows, prints, group, strict=True)), key=str)
    assert sorted(map(tuple, simhash.near_copies(docs, part=part).collect()), key=str) == wanted
    assert len(set(group)) < len(set(prints))  # some links join different fingerprints


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    assert [row.component_id for row in simhash.near_copies(docs).collect()] == [None]
    assert simhash.near_copies(docs.where("false")).count() == 0
