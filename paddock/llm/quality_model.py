"""A quality classifier without hand-made labels.

Simple labellers each vote on a document: fine, junk, or no opinion. Expectation-maximisation
over all documents estimates how often each labeller votes which way on fine and on junk
documents, and from that the probability that a document is junk given all its votes. These
probabilities are the labels of a linear model over hashed word shapes, which then scores every
document, the ones no labeller has a clear opinion on too.
"""

from __future__ import annotations

import operator
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import kept

FINE, NO_OPINION, JUNK = range(3)
LABELLERS = 8

# A labeller is taken to be right more often than not, and never to be infallible.
ACCURACY = (0.6, 0.99)

# Hashed features, and word shapes a Python worker remembers.
SIZE = 1 << 12
MAX_WORDS = 200_000

# The linear model learns from about this many documents; votes are counted on all of them.
TRAINING_DOCS = 10_000


def _of_category(first: str, start: int = 0x80) -> str:
    """All characters from ``start`` on whose Unicode category begins with ``first``, for a character class."""
    found = (chr(c) for c in range(start, sys.maxunicode + 1) if c < 0x20000 or c >= 0xE0000)
    return "".join(c for c in found if unicodedata.category(c)[0] == first)


_PLAIN = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)*[.,;:?!]?").fullmatch

# Vowel signs and other marks are part of a word, as are the joiners between letters.
_MARKS = _of_category("M") + "\u200c\u200d"
# Punctuation of other scripts than Latin, and that which all scripts share.
_OTHER_SIGNS = "".join(c for c in _of_category("P", 0x100) if not "\u2000" <= c <= "\u206f")
_SHARED_SIGNS = "".join(c for c in _of_category("P") if c <= "\xff" or "\u2000" <= c <= "\u206f")
_OTHER_ENDS = frozenset("।॥؟۔։።፧。！？｡")

_LETTERS = rf"[^\W\d_](?:[^\W\d_]|[{_MARKS}])*"
_PLAIN_IN_ANY_SCRIPT = re.compile(
    rf"[{_OTHER_SIGNS}]+|[{_OTHER_SIGNS}]*{_LETTERS}(?:['’-]{_LETTERS})*[.,;:?!{_OTHER_SIGNS}]*"
).fullmatch

# Letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, Han and Kana.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_NO_SHAPE = re.compile(f"[{_MARKS}{_OTHER_SIGNS}]+")
_NO_SHAPE_UNSPACED = re.compile(f"[{_MARKS}{_OTHER_SIGNS}{_SHARED_SIGNS}]+")


def _is_plain(word: str) -> bool:
    return _PLAIN(word) is not None or not word.isascii() and _PLAIN_IN_ANY_SCRIPT(word) is not None


def _ends_sentence(word: str) -> bool:
    last = word[-1]
    return last in ".?!" and word[-2:-1].isalpha() and not word[-2].isupper() or last in _OTHER_ENDS


def votes(text: str) -> list[int]:
    """The vote of each labeller on ``text``. Most labellers know only one kind of junk.

    All of them go by words, so they have no opinion on a text that is mostly in a script without
    spaces.
    """
    words = text.split()
    n = len(words)
    if not n or not text.isascii() and 3 * len(_UNSPACED.findall(text)) > sum(map(len, words)):
        return [NO_OPINION] * LABELLERS
    plain = sum(map(_is_plain, words))
    ends = sum(map(_ends_sentence, words))
    repeats = sum(map(operator.eq, words, words[1:]))
    symbols = sum(map(text.count, "#*$%&|<>"))
    junk = (
        10 * symbols > 3 * n,
        2 * sum(word.isupper() and len(word) > 1 for word in words) > n,
        5 * text.count("!!") > n,
        10 * repeats > 3 * n,
        n >= 50 and 100 * len(set(words)) < 15 * n,
        n >= 20 and 10 * len(set(zip(words, words[1:], strict=False))) < 3 * n,
    )
    return [JUNK if sure else NO_OPINION for sure in junk] + [
        FINE if 20 * plain > 19 * n and 20 * repeats <= n else JUNK if 10 * plain < 7 * n else NO_OPINION,
        FINE if n <= 40 * ends <= 20 * n and 20 * (symbols + repeats) <= n else NO_OPINION,
    ]


def junk_given_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of junk for each row of ``patterns`` (one vote per labeller), seen ``counts`` times.

    A labeller's accuracy is the share of its votes that agree with what all votes together say;
    having no opinion tells nothing.
    """
    accuracy, prior = np.full(patterns.shape[1], 0.8), 0.2
    says_junk, says_fine = patterns == JUNK, patterns == FINE
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        logit = np.log(prior / (1 - prior)) + (says_junk.astype(int) - says_fine) @ weight
        junk = 1 / (1 + np.exp(-logit))
        right = says_junk * junk[:, None] + says_fine * (1 - junk[:, None])
        share = (counts @ right + 8) / (counts @ (says_junk | says_fine) + 10)
        accuracy = np.clip(share, *ACCURACY)
        prior = (counts @ junk + 1) / (counts.sum() + 5)
    return junk


def _shape(word: str) -> int:
    """A feature for the look of a word: its letters as runs of capitals or small ones.

    Marks and signs of other scripts do not show, so their words look like any others.
    """
    if not word.isascii():
        word = (_NO_SHAPE_UNSPACED if _UNSPACED.search(word) else _NO_SHAPE).sub("", word)
    look = re.sub(r"[^\W\d_]+", lambda run: "A" if run[0].isupper() and len(run[0]) > 1 else "a", word)
    return 1 + xxhash.xxh3_64_intdigest(re.sub(r"\d+", "0", look)) % (SIZE - 1)


class Shapes(dict):
    """Maps words to features or, with ``weights``, to the weights of their features."""

    def __init__(self, weights: np.ndarray | None = None):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        feature = _shape(word)
        value = self[word] = feature if self.weights is None else float(self.weights[feature])
        return value


class Model(NamedTuple):
    """A linear model: the share of each feature among the words of a text, times its weight.

    Feature 0 is the share of words that repeat the one before.
    """

    weights: np.ndarray
    bias: float

    def junk(self, text: str, shapes: Shapes) -> float:
        """Probability that ``text`` is junk. A text without words is neither (0.5)."""
        words = text.split()
        if not words:
            return 0.5
        twice = sum(map(operator.eq, words, words[1:])) * float(self.weights[0])
        logit = self.bias + (sum(map(shapes.__getitem__, words)) + twice) / len(words)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shapes = Shapes()
    for batch in batches:
        features, shares = [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").split()
            found, count = np.unique(np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)), return_counts=True)
            twice = sum(map(operator.eq, words, words[1:]))
            features.append(np.append(found, 0))
            shares.append(np.append(count, twice) / max(1, len(words)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("votes"), pa.array(features, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))],
            ["votes", "features", "shares"],
        )


def _cast_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cast = [bytes(votes(text.as_py() or "")).hex() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(cast, pa.string())], ["text", "votes"])


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Learn a model from the texts of ``docs`` alone.

    An empty table gives a model that knows nothing (0.5 for every text).
    """
    cast = docs.select("text").mapInArrow(_cast_votes, "text string, votes string")
    # At most 3 ** LABELLERS rows, however many documents there are.
    seen = kept(cast.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))).toPandas().sort_values("votes")
    if seen.empty:
        return Model(np.zeros(SIZE), 0.0)
    patterns = np.array([list(bytes.fromhex(v)) for v in seen["votes"]])
    junk = dict(zip(seen["votes"], junk_given_votes(patterns, seen["n"].to_numpy(float)), strict=True))

    fraction = min(1.0, training_docs / seen["n"].sum())
    sample = (
        docs.select("text")
        .sample(fraction, seed=5)
        .mapInArrow(_cast_votes, "text string, votes string")
        .mapInArrow(_features, "votes string, features array<long>, shares array<double>")
        .toPandas()
    )
    if sample.empty:
        return Model(np.zeros(SIZE), 0.0)
    return _fit(sample["features"], sample["shares"], sample["votes"].map(junk).to_numpy(float))


def _fit(features, shares, junk: np.ndarray, rounds: int = 400, rate: float = 2.0, decay: float = 1e-5) -> Model:
    """Logistic regression on probabilities, by gradient descent with a step size per feature."""
    row = np.repeat(np.arange(len(junk)), features.map(len))
    column, value = np.concatenate(features.to_list()), np.concatenate(shares.to_list())
    weights, bias = np.zeros(SIZE), 0.0
    steps, bias_steps = np.full(SIZE, 1e-8), 1e-8
    for _ in range(rounds):
        logit = bias + np.bincount(row, weights[column] * value, minlength=len(junk))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - junk) / len(junk)
        slope = np.bincount(column, error[row] * value, minlength=SIZE) + decay * weights
        steps, bias_steps = steps + slope**2, bias_steps + error.sum() ** 2
        weights = weights - rate * slope / np.sqrt(steps)
        bias -= rate * error.sum() / np.sqrt(bias_steps)
    return Model(weights, float(bias))


def score(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``doc_id``, ``junk`` (probability) and ``kept`` (less than 0.5 or no words) of every whole text.

    One row per row of ``docs``; other columns are ignored. A text that is NULL or has no words
    cannot be judged by its words: it scores 0.5 and stays. ``model`` defaults to one trained on
    ``docs``.
    """
    model = model or train(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes(model.weights)
        for batch in batches:
            junk = [model.junk(text.as_py() or "", shapes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(junk, pa.float64())], ["doc_id", "junk"])

    return (
        docs.select("doc_id", "text")
        .mapInArrow(run, "doc_id long, junk double")
        .withColumn("kept", F.col("junk") <= 0.5)
    )


def drop_junk(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`score` keeps, with all their columns."""
    model = model or train(docs)

    def fine(batches: Iterable) -> Iterator:
        shapes = Shapes(model.weights)
        for texts in batches:
            yield texts.map(lambda text: model.junk(text or "", shapes) <= 0.5)

    fine.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.where(F.pandas_udf(fine, "boolean")(F.coalesce(F.col("text"), F.lit(""))))
