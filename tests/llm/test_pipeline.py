"""The corpus pipeline from end to end."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def test_odd_rows_and_an_empty_table(spark, scratch):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeilmnorst", k=pick.randint(2, 9))) for _ in range(300)]

    def text(size):
        return " ".join(pick.choices(words, k=size)).capitalize() + "."

    # Made-up documents: copies, near copies, a very long one, and rows without text, source or id.
    long, near = text(50_000), text(200)
    rows = [(i, text(150), "ab"[i % 2]) for i in range(40)] + [(40, long, "a"), (41, near, "a"), (42, near + " End.", "b")]
    rows += [(43, near, None), (44, None, "a"), (45, "", None), (None, text(90), "b"), (46, text(80), "a"), (46, text(80), "a")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars int, kept string")
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    docs.where("false").write.parquet(f"{scratch}/none/documents.parquet")

    found = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    texts = {hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows}
    assert {row.decoded_sha256 for row in found} <= texts
    assert len({row.doc_id for row in found} & set(range(40))) > 25
    assert len({row.doc_id for row in found} & {41, 42, 43}) <= 1
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
