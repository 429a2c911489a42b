"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

A token sequence is what BPE makes of its text exactly if every two neighbours in it are what
BPE makes of the two alone. That is a finite-state condition: a non-deterministic transducer
reads bytes, may end a token wherever a token can end, and drops every path on which two
neighbours would have merged otherwise. :class:`Transducer` determinises it lazily. Its state is
the last token; it looks ahead as far as the longest token that can come next, and works out
which tokens may follow only when a text first brings that state and that lookahead together.
Every beginning of a text has one valid sequence of tokens at most, so a place that turns out to
lead nowhere is never tried again, and the time stays linear.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.chunks import space_chunks

RANK_FILE = "byte_bpe_50k.tiktoken"

# Where a text is cut into pieces that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The state before the first token; all others are the rank of the last token.
START = 1 << 31

# Texts that are returned at a time.
TEXTS = 500

# Bounds of what a task remembers: arcs of the transducer, and chunks with their ids.
MAX_ARCS = 200_000
MAX_CHUNKS = 200_000


def rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one ``base64 rank`` pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The tokens of a rank file: read only, so one serves all that a Python worker does."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # For the bytes that any token begins with, the longest token that they begin with.
        self.longest: dict[bytes, int] = {}
        for token in ranks:
            rank = -1
            for size in range(1, len(token) + 1):
                rank = self.longest[token[:size]] = ranks.get(token[:size], rank)


class Transducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, vocabulary: Vocabulary, max_arcs: int = MAX_ARCS):
        self.ranks, self.tokens, self.longest = vocabulary.ranks, vocabulary.tokens, vocabulary.longest
        self.max_arcs = max_arcs
        self.arcs: dict[int, int] = {}
        self.neighbours: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of ``piece``."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ids: list[int] = []
        blind: set[int] = set()  # places from which no path leads to the end
        longest, arcs, tokens = self.longest.get, self.arcs, self.tokens
        state, at, size = START, 0, len(piece)
        while at < size:
            # Look ahead as far as any token could reach, which is most often four bytes or so.
            end = min(at + 4, size)
            ahead = longest(piece[at:end])
            if ahead is None:
                while ahead is None:
                    end -= 1
                    ahead = longest(piece[at:end])
            else:
                while end < size:
                    end += 1
                    more = longest(piece[at:end])
                    if more is None:
                        break
                    ahead = more
            rank = arcs.get(state << 32 | ahead)
            if rank is None:
                rank = self._arc(state, ahead)
            while rank >= 0 and at + len(tokens[rank]) in blind:
                rank = self._next(state, tokens[rank][:-1])
            if rank >= 0:
                ids.append(rank)
                state, at = rank, at + len(tokens[rank])
            else:
                blind.add(at)
                at -= len(tokens[ids.pop()])
                state = ids[-1] if ids else START
        return ids

    def _arc(self, state: int, ahead: int) -> int:
        """The longest token that may follow ``state`` where ``ahead`` is to be read, or -1."""
        if len(self.arcs) >= self.max_arcs:
            self.arcs.clear()
        rank = self.arcs[state << 32 | ahead] = self._next(state, self.tokens[ahead])
        return rank

    def _next(self, state: int, read: bytes) -> int:
        """The longest token at the beginning of ``read`` that may follow ``state``, or -1."""
        for size in range(len(read), 0, -1):
            rank = self.ranks.get(read[:size])
            if rank is not None and (state == START or self._stay_apart(state, rank)):
                return rank
        return -1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when one follows the other.

        While merges build both tokens, the parts on either side of the border change. The
        border goes if two parts that meet there would merge before either is used up.
        """
        pair = left << 32 | right
        apart = self.neighbours.get(pair)
        if apart is None:
            if len(self.neighbours) > self.max_arcs:
                self.neighbours.clear()
            apart = self.neighbours[pair] = not any(
                self.ranks.get(a + b, used_a) < used_a and self.ranks[a + b] <= used_b
                for a, made_a, used_a in self._edge(left, -1)
                for b, made_b, used_b in self._edge(right, 0)
                if made_a < used_b and made_b < used_a
            )
        return apart

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that stand at one side (0 left, -1 right) of a token while it is built.

        Each comes with the rank of the merge that makes it and of the one that uses it up.
        """
        known = self.edges.get((rank, side))
        if known is None:
            known, used = [], len(self.ranks)
            part = self.tokens[rank]
            while True:
                known.append((part, self.ranks[part], used))
                if len(part) == 1:
                    break
                used, part = self.ranks[part], self._parts(part, 2)[side]
            self.edges[rank, side] = known
        return known

    def _parts(self, piece: bytes, least: int = 1) -> list[bytes]:
        """``piece`` by the definition of BPE: merge the pair of lowest rank until none is left.

        It stops early at ``least`` parts.
        """
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > least:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
            at = min(range(len(ranked)), key=ranked.__getitem__)
            if ranked[at] == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Codec(dict):
    """Encodes texts to ids and decodes them.

    The dictionary itself maps a chunk of text to the packed ids of a space and that chunk.
    """

    def __init__(self, vocabulary: Vocabulary, max_chunks: int = MAX_CHUNKS):
        super().__init__()
        self.transducer = Transducer(vocabulary)
        self.tokens = vocabulary.tokens
        self.pieces = regex.compile(PATTERN)
        self.max_chunks = max_chunks
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        chunks = space_chunks(text)
        if chunks is None:
            return self._pieces(text)
        return self._pieces(chunks[0]) + b"".join(map(self.__getitem__, chunks[1:]))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.max_chunks:  # keep this many older ones too, so that frequent chunks stay
            self.older = dict(self)
            self.clear()
        packed = self.older.pop(chunk, None)
        if packed is None:
            packed = self._piece(" " + chunk) if chunk.isalpha() else self._pieces(" " + chunk)
        self[chunk] = packed
        return packed

    def _piece(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> bytes:
        """A word with punctuation shares the ids of the word alone."""
        return b"".join(
            self[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self._piece(piece)
            for piece in self.pieces.findall(text)
        )

    def decode(self, packed: bytes, step: int = 65_536) -> str:
        """The text of packed ids, read ``step`` ids at a time.

        A character may be spread over several tokens and steps; the UTF-8 decoder keeps its
        state between them. Bytes that are no UTF-8 become U+FFFD.
        """
        ids = np.frombuffer(packed, dtype="<u4")
        read = codecs.getincrementaldecoder("utf-8")(errors="replace")
        token = self.tokens.__getitem__
        parts = [read.decode(b"".join(map(token, ids[i : i + step].tolist()))) for i in range(0, len(ids), step)]
        return "".join(parts) + read.decode(b"", final=True)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once in each Python worker."""
    return Vocabulary(read_ranks(path))


def _codec(path: str) -> Codec:
    """A codec for one task: what it remembers goes when the task ends."""
    gc.set_threshold(200_000, 20, 100)  # its many entries live long; looking for garbage among them is slow
    return Codec(vocabulary(path))


def decode(ids: Column, path: str) -> Column:
    """The text of packed ``ids``. NULL gives NULL."""

    def run(batches: Iterable[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for values in batches:
            yield values.map(codec.decode, na_action="ignore")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(ids)


def _encode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [codec.encode(text.as_py() or "") for text in part.column("text")]
                digests = [hashlib.sha256(codec.decode(packed).encode("utf-8")).hexdigest() for packed in ids]
                sizes = pa.array([len(packed) // 4 for packed in ids], pa.int64())
                columns = [part.column("doc_id"), sizes, pa.array(ids, pa.binary()), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded_sha256"])

    return run


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every whole text, and a digest of the text that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (packed as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``, one row per row of ``docs``, whose other columns are ignored. Special
    tokens in a text are ordinary text; a NULL text counts as empty and has no ids. ``path`` is a
    rank file, by default the one in the folder TOKENIZER_DIR.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encode(path or rank_file()), "doc_id long, n_tokens long, ids binary, decoded_sha256 string"
    )
