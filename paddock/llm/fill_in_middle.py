"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in another order.

A text is cut after whole tokens, a token being a word with the white space before it. To find
the cuts, a rolling hash splits the text into chunks wherever the bytes before a place hash to a
given pattern, so a passage that many documents share falls into the same chunks in all of them.
What a chunk adds to the token count, and how its two ends join its neighbours, is worked out
once and looked up by the chunk's whole content afterwards. Sums of these counts give the number
of tokens of a text and the chunk that holds each cut.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Of 100 texts, those that are rearranged; of 100 of these, those whose suffix comes first.
REARRANGED = 50
SUFFIX_FIRST = 80

# Bytes of a chunk at least and at most; a place ends a chunk with a chance of 1 in 2 ** RARE.
SHORTEST, LONGEST, RARE = 64, 65_536, 9

# Bytes of text that are hashed at a time, and bytes of chunks that a Python worker remembers.
STEP = 1 << 20
MEMORY = 32 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_WINDOW = 16

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output", pa.binary()),
    ]
)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end; the bytes just before a place decide whether one ends there."""
    found = []
    for start in range(0, len(text), STEP):
        before = min(start, _WINDOW)
        hashed = _GEAR[np.frombuffer(text, np.uint8, min(STEP, len(text) - start) + before, start - before)]
        for width in (1, 2, 4, 8):
            hashed[width:] = hashed[width:] + (hashed[:-width] << np.uint32(width))
        found.append(np.flatnonzero(hashed[before:] >> np.uint32(32 - RARE) == 0) + start + 1)
    places = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
    places = places[np.diff(places, prepend=0) >= SHORTEST].tolist()
    ends = []
    for first, last in pairwise([0, *places, len(text)]):
        ends += [*range(first + LONGEST, last, LONGEST), last] if last > first else []
    return ends


class Chunk:
    """What a run of bytes adds to the tokens of the text around it."""

    __slots__ = ("inner", "opens_blank", "ends_in_word")

    def __init__(self, content: bytes):
        blank = _BLANK[np.frombuffer(content, np.uint8)]
        #: Where words end before white space inside the chunk.
        self.inner = np.flatnonzero(blank[1:] & ~blank[:-1]).astype(np.uint16) + np.uint16(1)
        self.opens_blank, self.ends_in_word = bool(blank[0]), not blank[-1]


class Chunks(dict):
    """Chunks by their content; it forgets all of them when they fill the memory."""

    def __init__(self, memory: int = MEMORY):
        super().__init__()
        self.memory, self.used = memory, 0

    def __missing__(self, content: bytes) -> Chunk:
        if self.used > self.memory:
            self.clear()
            self.used = 0
        chunk = self[content] = Chunk(content)
        self.used += 200 + len(content) + chunk.inner.nbytes
        return chunk


class Tokens:
    """The number of tokens of a text (``n``), and where each ends."""

    def __init__(self, text: bytes, chunks: Chunks):
        ends = chunk_ends(text)
        self.size = len(text)
        self.starts = [0, *ends[:-1]]
        self.chunks = [chunks[text[a:b]] for a, b in zip(self.starts, ends, strict=False)]
        # A word that ends with one chunk is counted with the next one, which opens with white space.
        self.split = [False, *(a.ends_in_word and b.opens_blank for a, b in pairwise(self.chunks))]
        counts = (len(chunk.inner) + split for chunk, split in zip(self.chunks, self.split, strict=False))
        self.until = list(accumulate(counts))
        self.n = self.until[-1] + 1 if text else 0

    def end(self, k: int) -> int:
        """The byte after the first ``k`` tokens."""
        if k in (0, self.n):
            return self.size if k else 0
        at = bisect_left(self.until, k)
        inside = k - (self.until[at - 1] if at else 0) - self.split[at]
        return self.starts[at] + (int(self.chunks[at].inner[inside - 1]) if inside else 0)


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", errors="replace"))


def rearrange(text: bytes, draws: list[int], chunks: Chunks, rearranged: int, suffix_first: int) -> tuple:
    """``n``, ``form``, the characters of prefix and middle, and the output for one text.

    ``draws`` are four random numbers: two choose the cuts, one whether to rearrange, one the form.
    """
    tokens = Tokens(text, chunks)
    if not text or draws[2] % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tokens.n, "plain", None, None, text
    a, b = sorted(tokens.end(draw % (tokens.n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    spm = draws[3] % 100 < suffix_first
    moved = [SUFFIX, suffix, PREFIX, prefix] if spm else [PREFIX, prefix, SUFFIX, suffix]
    output = b"".join([*moved, MIDDLE, middle])
    return tokens.n, "spm" if spm else "psm", _characters(prefix), _characters(middle), output


def _rearrange(seed: int, rearranged: int, suffix_first: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks()
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
                draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
                rows.append((doc, *rearrange(text.as_py() or b"", draws, chunks, rearranged, suffix_first)))
                size += len(rows[-1][-1])
                if size > STEP:
                    yield _table(rows)
                    rows, size = [], 0
            if rows:
                yield _table(rows)

    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA
    )


def fill_in_middle(
    docs: DataFrame, seed: int = 42, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Every document as a fill-in-the-middle training text.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Of 100 texts about ``rearranged`` are cut at two random
    tokens and put together as prefix, suffix, middle (``psm``) or, ``suffix_first`` of 100 times,
    suffix, prefix, middle (``spm``), each part after its mark. All others stay as they are
    (``plain``, with NULL lengths): also empty texts and those that contain a mark already. The id
    and ``seed`` alone decide, so reruns agree; rows that repeat an id are cut alike, and a NULL id
    counts as the empty text. A NULL text counts as empty. Other columns are ignored.
    """
    run = _rearrange(seed, rearranged, suffix_first)
    types = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(run, types)
        .withColumn("output", F.col("output").cast("string"))
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from, the inverse of :func:`fill_in_middle`."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
