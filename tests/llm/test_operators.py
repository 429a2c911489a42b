"""The text operators on small made-up rows, against brute force, round trips and other libraries."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (
    bpe,
    exact_dedup,
    html_text,
    huffman,
    licences,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    toxicity,
)
from paddock.llm.components import components
from paddock.llm.token_files import Encoder, read_token_files, write_token_files

# ``kept`` and ``digest`` are extra columns with names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, kept string, digest int"


def documents(spark, rows):
    """Rows (doc_id, text, source) as a table of documents."""
    return spark.createDataFrame([(i, t, None, s, "x", 1) for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def words():
    """Made-up words."""
    pick = random.Random(4)
    return ["".join(pick.choice("abcdeilmnorst") for _ in range(pick.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="module")
def odd(spark, words):
    """NULL, empty, blank, repeated, tied and very long texts, and NULL sources."""
    long = " ".join(random.Random(1).choices(words, k=60_000))
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t", "b"), (4, "One  two\nthree", "a"), (5, "One two three", None)]
    rows += [(6, long, "b"), (7, "a" * 30_000, "a"), (8, "One two three", "a"), (8, "One two three", "a")]
    rows += [(9, "naïve <|endoftext|> 你好 🙂\r\n  x", "c")]
    return documents(spark, rows)


def everything(spark, docs):
    """Every operator that works on a table of documents, by name."""
    labels = spark.createDataFrame([(4, 1), (6, 0), (99, 1), (5, None)], "doc_id long, toxic int")
    yield "rules", quality_rules.judge(docs)
    yield "model", quality_model.score(docs)
    yield "exact", exact_dedup.copy_groups(docs)
    yield "near", near_dedup.near_copies(docs)
    yield "mix", mixing.schedule(docs)
    yield "bpe", bpe.encode_documents(docs)
    yield "toxicity", toxicity.score(docs, toxicity.learn(docs, labels))


def test_one_row_for_each_row_also_for_odd_and_empty_tables(spark, odd):
    for docs, rows in ((odd, 10), (odd.where("false"), 0)):
        for name, result in everything(spark, docs):
            assert result.count() == rows, name
    assert licences.licence_scan(odd).count() == 9
    assert licences.licence_scan(odd.where("false")).count() == 0
    for stage in (quality_model.drop_junk, exact_dedup.drop_copies, near_dedup.drop_near_copies, mixing.mix):
        assert stage(odd).columns == odd.columns
        assert stage(odd.where("false")).count() == 0


def test_exact_copies_frequent_and_rare(spark):
    rows = [(i, "the  same\ttext" if i % 3 else "the same text", "s") for i in range(300, 500)]
    rows += [(i, f"text {i // 2}", "s") for i in range(100)] + [(None, "no id", "s")]
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(" ".join(text.split()), []).append(i)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_groups(documents(spark, rows), 0.1).collect()}
    want = set()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert got == want
    assert exact_dedup.drop_copies(documents(spark, rows)).count() == len(groups)


def test_near_copies_match_brute_force(spark, words):
    pick, rows = random.Random(7), []
    for group in range(30):
        text = pick.choices(words, k=pick.randint(1, 120))
        for _ in range(pick.randint(1, 12)):
            copy = [w if pick.random() > 0.01 else pick.choice(words) for w in text]
            rows.append((len(rows), " ".join(copy), str(group)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} for i, t, _ in rows for w in [t.split()]}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_dedup.near_copies(documents(spark, rows), words=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_large_bucket_is_compared_in_blocks(spark, words, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    text = random.Random(2).choices(words, k=200)
    rows = [(i, " ".join([*text[:i], f"new{i}", *text[i + 1 :]]), "s") for i in range(40)]
    assert near_dedup.near_copies(documents(spark, rows)).agg(F.max("component_id")).first()[0] == 0


def test_thousands_of_different_near_copies_match_brute_force(spark, words):
    pick = random.Random(5)
    text, rows = pick.choices(words, k=300), []
    for i in range(2500):
        copy = list(text)
        for at in pick.sample(range(300), pick.choice([1, 4, 8, 12, 16])):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy), "s"))
    seen: dict = {}
    has = np.zeros((len(rows), 150_000), dtype=np.float32)
    for i, t, _ in rows:
        w = t.split()
        has[i, [seen.setdefault(tuple(w[k : k + 3]), len(seen)) for k in range(298)]] = 1
    # Only shingles of several texts can be common to two.
    size, often = has.sum(axis=1), has[:, has.sum(axis=0) > 1]
    common = often @ often.T
    linked = 100 * common >= 85 * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(len(rows))
    while (lower := np.where(linked, root[None, :], len(rows)).min(axis=1)).tolist() != root.tolist():
        root = lower
    assert 100 < len(set(root.tolist())) < 2000
    got = near_dedup.near_copies(documents(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root.tolist()))


def test_units_of_a_large_bucket_grow_with_its_size(spark):
    def bucket(size):
        ids = spark.range(size).select(F.col("id").alias("doc_id"), F.lit(0).alias("band"), F.lit(5).alias("key"))
        return ids.withColumn("blocks", F.lit(-(-size // near_dedup.BLOCK)).cast("long"))

    for size in (5_000, 50_000):
        units = near_dedup._first_units(bucket(size)).groupBy("i").count()
        assert units.agg(F.sum("count")).first()[0] < 1.3 * size
        assert units.agg(F.max("count")).first()[0] < 2 * near_dedup.BLOCK
    # One group but for three members: only these are compared with the others.
    groups = spark.range(3, 5_000).select(F.col("id").alias("node"), F.lit(3).cast("long").alias("component"))
    units = near_dedup._units_apart(bucket(5_000), groups)
    assert units.where("i = 0").select("doc_id").distinct().count() == 5_000
    assert units.count() < 5_000 + 3 * 25
    assert near_dedup._units_apart(bucket(5_000), groups.unionAll(spark.sql("select id, 3L from range(3)"))).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in [*range(50, 60), 100]}


def test_mix_comes_near_its_targets_and_repeats(spark):
    pick = random.Random(3)
    rows = [(i, "w " * pick.randint(1, 60), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = documents(spark, rows)
    due = mixing.schedule(docs).collect()
    by_target: Counter = Counter()
    for r in due:
        assert r.taken in (0, r.size, 2 * r.size)
        by_target[r.source_size, r.target] += r.taken
    total = sum(size for size, _ in by_target)
    assert sum(target for _, target in by_target) == pytest.approx(1.5 * total)
    for (size, target), taken in by_target.items():
        assert target <= 2 * size and abs(taken - target) <= 0.01 * target + 60
    assert sorted(due) == sorted(mixing.schedule(docs.repartition(3)).collect())
    assert mixing.mix(docs).count() == sum(r.copies for r in due)


def test_short_documents_move_up_past_a_long_one(spark):
    docs = documents(spark, [(0, "w " * 5000, "a"), *((i, "w " * 5, "a") for i in range(1, 1001))])
    for seed in range(4):
        due = mixing.schedule(docs, budget=0.49, seed=seed).collect()
        assert sum(r.taken for r in due) == 4900
        assert all(r.finish <= 1 for r in due if r.taken)


def test_source_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", True, 10), ("b", True, 100), ("", False, 100)], "source string, named boolean, source_size long")
    got = {(r.source, r.named): r.target for r in mixing.source_targets(sizes).collect()}
    # 315 words by weights 3, 1, 2: a stops at 20, the rest goes 1 : 2, and NULL's 196.7 fits.
    assert got == pytest.approx({("a", True): 20, ("b", True): 295 / 3, ("", False): 590 / 3})


def test_bpe_agrees_with_tiktoken_and_decodes(spark, odd):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.rank_file()
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    codec, pick = bpe.Codec(bpe.vocabulary(path), max_chunks=300), random.Random(5)
    signs = " \t\n\r\x0b\xa0　abcdetonTHE'ss're'll123½Ⅷ_-=.,!éß你🙂‍Ωж  \n"
    for _ in range(3000):
        text = "".join(pick.choices(signs, k=pick.randint(0, 30)))
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == other.encode_ordinary(text), repr(text)
        assert codec.decode(packed, step=1) == text
    back = bpe.encode_documents(odd).select(F.sha2(bpe.decode(F.col("ids"), path), 256).alias("again"), "decoded_sha256")
    assert back.where("not again <=> decoded_sha256").count() == 0


def test_last_stage_decodes_its_ids(spark, odd):
    got = corpus_pipeline.encode(spark, odd, "").select("doc_id", "decoded_sha256").collect()
    texts = odd.select("doc_id", "text").collect()
    want = [(i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in texts]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_huffman_round_trip_and_limit():
    pick = np.random.default_rng(0)
    ids = np.minimum(pick.zipf(1.3, 20_000), 3000)
    symbols, counts = np.unique(ids, return_counts=True)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and (0.5 ** lengths.astype(float)).sum() <= 1
    code = huffman.Code(symbols, lengths)
    for n in (0, 1, 255, 256, 257, 20_000):
        payload, checkpoints = code.encode(ids[:n])
        assert (code.decode(payload, checkpoints, n) == ids[:n]).all()
    assert huffman.code_lengths(np.array([5])).tolist() == [1]
    assert huffman.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_token_files_keep_order_and_ids(spark, odd, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    write_token_files(odd.repartition(4), f"{scratch}/tokens")
    got = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, odd.select("doc_id", "text").orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(odd.where("false"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_encoder_looks_up_repeated_words_once():
    class Counted(dict):
        lookups = 0

        def get(self, key, default=None):
            self.lookups += 1
            return super().get(key, default)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "<u2")
    encoder.known = Counted()
    texts = ["to be, or not to be " * 500, "", " ", "two  spaces", "be\n not", "<|endoftext|> or"]
    got = encoder.encode(pa.array(["left out", *texts]).slice(1), 0).to_pylist()
    coded = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert got == [np.array([*one.ids, 0], "<u2").tobytes() for one in coded]
    assert encoder.known.lookups < 50


def test_measures_of_a_text():
    text = "a b c d e x a b c d e\nline |\nline |\n \n"
    assert quality_rules.measure(text) == (15, 21, 2, 1, 10)
    assert quality_rules.measure("") == (0, 0, 0, 0, 0)


def test_rule_order_does_not_change_verdicts(spark, odd):
    names = list(quality_rules.RULES)
    one, other = (quality_rules.judge(odd, order).collect() for order in (names, names[::-1]))
    assert one == other


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_model_finds_junk_without_labels(labelled):
    docs, labels = labelled
    seen = quality_model.score(docs).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, seen))
    assert share[1] > 0.98 and share[0] < 0.1


def test_clean_texts_in_other_scripts_are_no_junk(spark, words):
    # Made-up texts: shuffled words of a few sentences, and strings of symbols as junk.
    pick = random.Random(6)
    hindi = "यह एक अच्छी किताब है और मैं इसे हर दिन पढ़ता हूँ क्योंकि इसमें बहुत सी कहानियाँ हैं".split()
    thai, chinese = "วันนี้อากาศดีมากและฉันไปเดินเล่นที่สวน", "今天天气很好我们一起去公园散步然后回家吃饭"
    rows = [(i, " ".join(pick.choices(words, k=12)).capitalize() + ".", "fine") for i in range(600)]
    rows += [(i, " ".join("".join(pick.choices("#*$%&|<>x1", k=5)) for _ in range(30)), "junk") for i in range(600, 700)]
    for i in range(700, 720):
        rows.append((i, " ".join(" ".join(pick.sample(hindi, 12)) + "।" for _ in range(4)), "other"))
        rows.append((i + 20, " ".join("".join(pick.sample(thai, 30)) for _ in range(6)), "other"))
        rows.append((i + 40, "".join("".join(pick.sample(chinese, 9)) + pick.choice("，。！") for _ in range(20)), "other"))
    assert all(quality_model.JUNK not in quality_model.votes(text) for _, text, kind in rows if kind == "other")
    docs = documents(spark, rows)
    kept = {r.source: r.n for r in quality_model.drop_junk(docs).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"fine": 600, "other": 60}


def test_toxicity_on_held_out_labels(labelled):
    docs, labels = labelled
    held_out = F.col("doc_id") % 3 == 0
    lexicon = toxicity.learn(docs, labels.where(~held_out))
    seen = toxicity.score(docs, lexicon).join(labels.where(held_out), "doc_id").collect()
    hits = [r.predicted for r in seen if r.toxic]
    assert sum(hits) > 0.85 * len(hits)
    assert sum(r.predicted for r in seen if not r.toxic) < 0.03 * len(seen)


def test_toxic_words_are_folded_and_exceptions_count_nothing():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " idiot  proof ": 0.0}, 0.0, (1.0, 1.0))
    automaton = lexicon.automaton()
    assert toxicity.evidence("1D10t", automaton) == toxicity.evidence("іdіоt", automaton) != (0.0, 0.0)
    assert toxicity.evidence("idiot-proof", automaton) == (0.0, 0.0)


def test_licences_in_other_words(spark):
    rows = [
        (1, "Copyright 2020 A. Nyone\nReleased under the MIT Licence", "s"),
        (2, "some text\nlicensed under the apache license version 2.0\nmore", "s"),
        (3, "Not released under the MIT License.", "s"),
    ]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.licence_scan(documents(spark, rows)).collect()}
    assert got == {1: (["MIT"], True), 2: (["Apache-2.0"], False), 3: ([], False)}


def test_full_licence_texts_in_longer_files(spark):
    texts = {name: resources.files("paddock.llm").joinpath(f"licence_texts/{name}.txt").read_text() for name in ("MIT", "BSD-2-Clause", "GPL-3.0")}
    body = texts["BSD-2-Clause"].split("\n", 1)[1].replace("1. ", "* ").replace("2. ", "* ")
    comment = "\n".join(" * " + line for line in textwrap.wrap(texts["MIT"].split("\n\n", 2)[2], 60))
    rows = [
        (1, texts["GPL-3.0"], "s"),
        (2, f"/*\n * Copyright 2020 A. Nyone\n *\n{comment}\n */\nint main() {{}}\n", "s"),
        (3, f"Copyright (c) 2020, A. Nyone\nAll rights reserved.\n{body}", "s"),
        (4, texts["MIT"].replace("free of charge", "for a fee"), "s"),
        (5, f"Notes\n\n{texts['MIT']}\n\n{texts['GPL-3.0']}\nmore", "s"),
    ]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.licence_scan(documents(spark, rows)).collect()}
    assert got == {
        1: (["GPL-3.0"], True),
        2: (["MIT"], False),
        3: (["BSD-2-Clause"], True),
        4: ([], False),
        5: (["GPL-3.0", "MIT"], False),
    }


def test_main_text_without_its_surroundings(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><div id=menu>a b c</div><div class='post'>"
        "<h2>Tom &amp; co</h2><div>One two<br>three <i>fo</i>ur</div><div class='ad-box'>buy now at our shop</div>"
        "<p>five&nbsp;six<p>seven</div><section id=comments><p>What a nice article</p></section><footer>c</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page, 3), (2, None, None, 3), (3, "u", "<nav>a", 3)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert got == {1: "Tom & co\n\nOne two three four\n\nfive six\n\nseven", 2: "", 3: ""}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='right-sidebar'>{}</body>",
        "<div class='content no-sidebar'>{}</div>",
        "<div class='right-sidebar'><article>{}</article></div>",
        "<form id=page>{}</form>",
        "<main class=social>{}</main><div class=sidebar><p>Other news of the day and more of it</div>",
        "<div>{}</div><div id=comments><p>I read all of it twice and liked it a lot, thank you very much</div>",
    ],
)
def test_names_of_a_wrapper_do_not_hide_the_article(page):
    article = "<p>One two three four five</p><p>Six <math><mi>x</mi><mo>=</mo><mn>7</mn></math> eight</p>"
    menu = "<div class=menu><a href=a>Home</a> <a href=b>All our other pages and news</a></div>"
    assert html_text.main_text(page.format(menu + article), {}) == "One two three four five\n\nSix x=7 eight"
