"""Quality rules as a short-circuit cascade.

Every document gets its basic measures. The other rules only run on documents that no rule has
rejected yet. Their order follows from a sample: first the rule that rejects most per second of
its own work. The order changes how long the cascade takes, never its verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\r\x0b\x0c"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Documents on which cost and selectivity of the rules are measured, on average.
SAMPLE = 2000


class Measures(NamedTuple):
    """What every document is measured by."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        """Whether the text is too short or repeats too much of itself."""
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of WINDOW words found twice or more, its first place included."""
    windows = window_hashes(word_hashes(words), WINDOW)
    if not len(windows):
        return 0
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def measure(text: str) -> Measures:
    """The measures of one text; words end at ASCII white space."""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return Measures(
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _many_symbols(text: str, seen: Measures) -> bool:
    return 10 * seen.n_symbols > seen.n_words


def _same_lines(text: str, seen: Measures) -> bool:
    return 2 * seen.n_dup_lines > text.count("\n") + 1


def _odd_word_length(text: str, seen: Measures) -> bool:
    return not 2 * seen.n_words <= seen.word_chars <= 30 * seen.n_words


def _shouting(text: str, seen: Measures) -> bool:
    return 2 * sum(word.isupper() and len(word) > 1 for word in text.split()) > seen.n_words


def _exclaiming(text: str, seen: Measures) -> bool:
    return 5 * text.count("!!") > seen.n_words


# Each rule tells whether it rejects a text.
RULES: dict[str, Callable[[str, Measures], bool]] = {
    "many_symbols": _many_symbols,
    "same_lines": _same_lines,
    "odd_word_length": _odd_word_length,
    "shouting": _shouting,
    "exclaiming": _exclaiming,
}


def _trial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run every rule on every text and report its seconds and rejections."""
    seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        measured = [measure(text) for text in texts]
        for name, rejects in RULES.items():
            began = perf_counter()
            rejected[name] += sum(map(rejects, texts, measured))
            seconds[name] += perf_counter() - began
    yield pa.RecordBatch.from_pydict(
        {"rule": list(RULES), "seconds": list(seconds.values()), "rejected": list(rejected.values())}
    )


def rule_order(docs: DataFrame, sample: int = SAMPLE) -> list[str]:
    """The names of RULES, by rejections per second on about ``sample`` documents, most first."""
    fraction = min(1.0, sample / max(1, docs.count()))
    trial = (
        docs.select("text")
        .sample(fraction, seed=11)
        .mapInArrow(_trial, "rule string, seconds double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth"))
    )
    worth = {row["rule"]: row["worth"] for row in trial.collect()}  # one row per rule
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def _cascade(order: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = [RULES[name] for name in order]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                seen = measure(text)
                kept = not seen.failed and not any(rejects(text, seen) for rejects in rules)
                rows.append((*seen, seen.failed, kept))
            columns = [pa.array(column) for column in zip(*rows, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], ["doc_id", *Measures._fields, "base_failed", "kept"]
                )

    return run


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Measure every whole text and tell whether it passes all rules.

    Returns one row per row of ``docs``: ``doc_id``, the fields of :class:`Measures`,
    ``base_failed`` and ``kept``. A NULL text counts as empty, and an empty text fails for want of
    words. Other columns are ignored. ``order`` names the rules in the order to run them in; by
    default :func:`rule_order` finds it.
    """
    measures = ", ".join(f"{name} long" for name in Measures._fields)
    return docs.select("doc_id", "text").mapInArrow(
        _cascade(order or rule_order(docs)), f"doc_id long, {measures}, base_failed boolean, kept boolean"
    )
