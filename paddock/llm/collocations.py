"""Phrases whose words stand together more often than chance would have it.

Counting every phrase of up to five words as text would shuffle a corpus many times over. Here
each task hashes all phrases of one length at once: the polynomial of a phrase's word hashes is
the difference of two prefix polynomials (Rabin-Karp), worked out in numpy for a whole block of
words. Only these fingerprints and their counts are shuffled, and a phrase is looked at only if
both phrases one word shorter are frequent. What is frequent is known from a bitmap of fixed
size: a hash that is set by chance lets a rare phrase through, never keeps a frequent one out.

A last pass groups the occurrences of each frequent fingerprint, compares them word by word with
the first of them, and writes that one out as text. Counts of texts are exact, so a collision of
fingerprints cannot change any result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.hashing import mixed
from paddock.llm.tables import kept

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"

# The bitmap of frequent fingerprints has 2 ** BITS bits. With more phrases than a quarter of
# that, ever more rare ones are shuffled too; raise it for such corpora.
BITS = 27

# Bits of a fingerprint that are shuffled besides those of its place in the bitmap.
MORE_BITS = 13

# Groups that the phrases of a language are dealt to, before the best of all groups are ranked.
GROUPS = 64

# Words that are hashed at a time.
BLOCK = 1_000_000

# A word may hold any other byte; 0xFF occurs in no UTF-8 text and marks the end of a piece.
_BREAK = b"\xff"
_FOLD = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + b".,;:!?\n\v\f\r", bytes(range(ord("a"), ord("z") + 1)) + _BREAK * 10
)

# Powers of an odd number and of its inverse, modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of ``text`` in order, with a break after each piece."""
    return text.translate(_FOLD).replace(_BREAK, b" \xff ").split() + [_BREAK]


class Block:
    """Neighbouring words of texts in one language, each known by a number (a break is 0)."""

    def __init__(self, language: str):
        self.language = language
        self.numbers: dict[bytes, int] = {_BREAK: 0}
        self.words: list[int] = []

    def add(self, text: bytes) -> None:
        numbers = self.numbers
        self.words += [numbers.setdefault(word, len(numbers)) for word in words_and_breaks(text)]

    def seal(self) -> None:
        """Work out the prefix polynomials; no text can be added afterwards."""
        self.words = np.array(self.words, dtype=np.int64)
        self.names = list(self.numbers)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, len(self.names))
        size = len(self.words)
        self.inverse = np.cumprod(np.full(size, _INVERSE, dtype=np.uint64))
        powers = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes[self.words] * powers)])
        self.breaks = np.concatenate([[0], np.cumsum(self.words == 0)])
        self.salt = np.uint64(xxhash.xxh3_64_intdigest(self.language.encode("utf-8")))

    def fingerprints(self, size: int) -> np.ndarray:
        """One fingerprint for each run of ``size`` words or breaks, of this language and length."""
        count = max(0, len(self.words) - size + 1)
        return mixed((self.sums[size:] - self.sums[:-size])[:count] * self.inverse[:count] + self.salt + np.uint64(size))

    def runs(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words without a break begin."""
        return np.flatnonzero(self.breaks[size:] == self.breaks[:-size])


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Block]:
    for batch in batches:
        open_blocks: dict[str, Block] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            block = open_blocks.setdefault(language, Block(language))
            block.add(text.as_py())
            if len(block.words) >= size:
                yield open_blocks.pop(language)
        yield from open_blocks.values()


class Sieve:
    """A set of fingerprints in a bitmap; it may hold others too."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << (bits - 6), dtype=np.uint64)

    def add(self, slots: np.ndarray, values: np.ndarray) -> None:
        self.slots[slots] |= values

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> self.shift
        return self.slots[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _count(size: int, sieve, bits: int, block_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_words):
            block.seal()
            at = block.runs(size)
            if size > 1:
                likely = sieve.value.holds(block.fingerprints(size - 1))
                at = at[likely[at] & likely[at + 1]]
            found, counts = np.unique(block.fingerprints(size)[at] >> np.uint64(64 - bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["print", "n"])

    return run


def same_phrases(block: Block, at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Where each phrase that begins at one of ``at`` occurs first, and how often it does.

    Fingerprints only group the occurrences: whatever differs in a word from the first of its
    group stays behind for the next round.
    """
    while len(at):
        _, first, group = np.unique(block.fingerprints(size)[at], return_index=True, return_inverse=True)
        same = np.ones(len(at), dtype=bool)
        for word in range(size):
            same &= block.words[at + word] == block.words[at[first][group] + word]
        yield from zip(at[first].tolist(), np.bincount(group[same], minlength=len(first)).tolist(), strict=True)
        at = at[~same]


def _write_out(longest: int, sieve, block_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_words):
            block.seal()
            phrases, sizes, counts = [None], [0], [int((block.words != 0).sum())]
            for size in range(1, longest + 1):
                at = block.runs(size)
                at = at[sieve.value.holds(block.fingerprints(size)[at])]
                for first, count in same_phrases(block, at, size):
                    phrases.append(b" ".join(map(block.names.__getitem__, block.words[first : first + size].tolist())))
                    sizes.append(size)
                    counts.append(count)
            columns = [pa.array([block.language] * len(sizes)), pa.array(phrases, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes), pa.array(counts)], ["lang", "phrase", "size", "n"])

    return run


def frequent_phrases(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, bits: int = BITS, block_words: int = BLOCK
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by a space), ``size`` (its words) and ``n``. One
    more row for each language has a NULL phrase, size 0 and the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    sieve, sent = Sieve(bits), None
    for size in range(1, longest + 1):
        counts = (
            texts.mapInArrow(_count(size, sent, bits + MORE_BITS, block_words), "print long, n long")
            .groupBy("print")
            .agg(F.sum("n").alias("n"))
        )
        # One row for each 64 bits of the bitmap at most, however many phrases there are.
        slots = (
            counts.where(F.col("n") >= least)
            .select(F.shiftrightunsigned("print", MORE_BITS).alias("place"))
            .groupBy(F.shiftrightunsigned("place", 6).alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("value"))
        ).toPandas()
        sieve.add(slots["slot"].to_numpy(np.int64), slots["value"].to_numpy(np.int64).view(np.uint64))
        sent = spark.sparkContext.broadcast(sieve)
    found = texts.mapInArrow(_write_out(longest, sent, block_words), "lang string, phrase binary, size long, n long")
    return (
        found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | F.col("phrase").isNull())
    )


def score(a: str, n: str, l: str, r: str) -> Column:
    """``1000 * a * n / (l * r)`` of four columns, rounded down; exact where products pass 64 bits."""
    a, n, l, r = (f"cast({name} as decimal(19, 0))" for name in (a, n, l, r))
    return F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, **options: int) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A-Z count as lower case; a phrase ends at punctuation and line ends, and its words at spaces
    and tabs. Only phrases of two to ``longest`` words that occur ``least`` times or more count. A
    phrase is cut in two where its parts explain it best, and scores 1000 times the number of
    times that it occurs more often than by chance. Phrases that only occur inside one longer
    phrase are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those
    of its two parts), ``n`` (all words of the language) and ``score``. Equal scores are ranked by
    ``a``, then by phrase. A NULL language counts as ``NO_LANGUAGE``, a NULL text as empty; rows that
    repeat count each time; other columns are ignored. ``options`` go to :func:`frequent_phrases`.
    """
    counted = kept(frequent_phrases(docs, longest, least, **options))
    totals = counted.where("phrase is null").select("lang", "n")
    known = counted.where("phrase is not null").select("lang", "phrase", "size", F.col("n").alias("a"))
    found = known.where("size > 1").withColumn("words", F.split("phrase", " "))

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    k, size = F.col("k"), F.col("size").cast("int")
    parts = known.select("lang", "phrase", "a")
    lowest = (
        found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
        .select("lang", "phrase", "a", "k", joined(1, k).alias("first"), joined(k + 1, size - k).alias("rest"))
        .join(parts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score("a", "n", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    )
    # A phrase inside a longer one of the same count is also inside one just a word longer.
    longer = found.where("size > 2").select(
        "lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase")
    )
    best = lowest.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))).orderBy(*order)
    ranked = best.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
