"""Toxicity scores from a weighted lexicon.

Words are folded first: look-alike letters of other scripts and digits that stand for letters
become the letters they imitate. The lexicon holds word beginnings and whole words, each with
the log-odds of toxic against other labelled texts, and exceptions without weight. An
Aho-Corasick automaton finds the longest entry at every word in one pass, so an exception phrase
overrides the toxic word it begins with. Weights found are set against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Look-alike characters, and digits and signs used as letters.
FOLDED = str.maketrans(
    "аеорсухівкмнтαεορτυικνμ013457@$",
    "aeopcyxibkmhtaeoptuiknmoieast" + "as",
)

# Harmless phrases that begin with a word which may be in the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof")

# The lexicon is learned from about this many labelled documents, and holds at most so many entries.
TRAINING_DOCS = 12_000
MAX_ENTRIES = 20_000

# Lengths of the word beginnings considered, texts an entry must occur in, least log-odds.
STEMS = range(3, 10)
MIN_TEXTS = 4
MIN_WEIGHT = 2.5


def fold(text: str) -> str:
    """``text`` as folded lower-case words, each with a space on either side."""
    words = re.sub(r"[\W_]+", "  ", text.lower().translate(FOLDED))
    return f" {words.strip()} "


class Lexicon(NamedTuple):
    """Entries with their weights, and what turns matches into a score."""

    entries: dict[str, float]
    bias: float
    slopes: tuple[float, float]

    def automaton(self) -> ahocorasick.Automaton:
        """The automaton over all entries; each yields its weight."""
        found = ahocorasick.Automaton()
        found.add_word("\\0", 0.0)  # an automaton needs one entry
        for entry, weight in self.entries.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of :func:`evidence`."""
        return 1 / (1 + np.exp(-np.clip(self.bias + features @ np.array(self.slopes), -30, 30)))


def evidence(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """What speaks for toxicity in ``text``: total weight (log), and weight per word."""
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter_long(folded))
    return float(np.log1p(total)), total / (10 + folded.count("  ") + 1) * 10


def _stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word beginning and whole word occurs."""
    texts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(fold(text or "").split())
            found = {f" {word[:n]}" for word in words for n in STEMS if n <= len(word)}
            texts[toxic].update(found | {f" {word} " for word in words})
    for toxic, counts in texts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())],
            ["stem", "toxic", "texts"],
        )


def learn(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    Labels without a value or a document are ignored. Without any toxic document the lexicon is
    empty, and every text scores the same.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    fraction = min(1.0, training_docs / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(fraction * 1_000_000)
    # About ``training_docs`` slim rows, so broadcasting them is safe at any size of the corpus.
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels.where(chosen)), "doc_id")

    found = (
        labelled.select("text", "toxic")
        .mapInArrow(_stems, "stem string, toxic int, texts long")
        .groupBy("stem")
        .agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("toxic"),
            F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("other"),
        )
    )
    size = labelled.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    n_toxic, n_other = int(size.get(1, 0)), int(size.get(0, 0))
    weight = F.log((F.col("toxic") + 0.1) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    stems = (
        found.where(F.col("toxic") >= MIN_TEXTS)
        .withColumn("weight", weight)
        .where(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("toxic"), "stem")
        .limit(MAX_ENTRIES)
        .toPandas()
    )
    toxic = dict(zip(stems["stem"], stems["weight"].astype(float), strict=True))
    entries = {stem: w for stem, w in toxic.items() if not _covered(stem, w, toxic)}
    entries |= {fold(phrase): 0.0 for phrase in EXCEPTIONS}
    return _calibrated(labelled, entries)


def _covered(stem: str, weight: float, toxic: dict[str, float]) -> bool:
    """Whether a shorter beginning says as much."""
    return any(toxic.get(stem[:n], 0.0) >= weight - 0.2 for n in range(4, len(stem)))


def _calibrated(labelled: DataFrame, entries: dict[str, float]) -> Lexicon:
    """Fit the score to the labels by logistic regression on the evidence (Newton's method)."""
    raw = Lexicon(entries, 0.0, (0.0, 0.0))
    rows = labelled.select("toxic", "text").mapInArrow(_evidence_of(raw, "toxic"), "toxic int, total double, per_word double").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[["total", "per_word"]].to_numpy(float)])
    y, w = rows["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return Lexicon(entries, float(w[0]), (float(w[1]), float(w[2])))


def _evidence_of(lexicon: Lexicon, key: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            seen = [evidence(text.as_py() or "", automaton) for text in batch.column("text")]
            total, per_word = np.array(seen, dtype=float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(total), pa.array(per_word)], [key, "total", "per_word"]
            )

    return run


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic is likelier) and ``predicted`` (1 from ``threshold`` on).

    One row per row of ``docs``, over whole texts; other columns are ignored. A NULL or empty text
    has no evidence and gets the lowest score.
    """
    seen = docs.select("doc_id", "text").mapInArrow(
        _evidence_of(lexicon, "doc_id"), "doc_id long, total double, per_word double"
    )
    return seen.select("doc_id", _logistic(lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _logistic(lexicon: Lexicon) -> Column:
    total, per_word = lexicon.slopes
    logit = F.lit(lexicon.bias) + F.lit(total) * F.col("total") + F.lit(per_word) * F.col("per_word")
    return 1 / (1 + F.exp(-logit))
