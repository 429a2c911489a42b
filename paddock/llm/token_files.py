"""Token files: the ids of a corpus in document order, Huffman-coded in independent blocks.

A set of token files is a folder with two Parquet tables:

* ``code``: each id that occurs with its ``count`` and code ``length``; canonical codes follow
  from the lengths.
* ``blocks``: whole documents packed into blocks of about ``BLOCK`` ids. A block has its place
  (``shard``, and ``first``: the ids before it in that shard), its documents (``doc_ids``, ``n_tokens``), the coded ``payload`` and
  the bit offsets (``checkpoints``) from which decoding can begin.

Spark's writer commits both, so a lost executor leaves no half-written file, and any store that
Spark can write to will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.chunks import cut_at_spaces
from paddock.llm.huffman import MAX_BITS, Code, code_lengths

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 65_536

# Texts that are encoded together, new chunks that the tokenizer takes as one text (short enough for
# the processor's cache), and chunks whose ids a Python worker remembers.
TEXTS = 1000
JOINED = 500
MAX_CHUNKS = 700_000

_BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("checkpoints", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
_BLOCKS_DDL = (
    "shard int, first long, doc_ids array<long>, n_tokens array<long>, "
    "checkpoints array<long>, payload binary"
)


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct chunk of text once."""

    def __init__(self, path: str, packing: str):
        self.packing = packing
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Marks that the tokenizer always parts from the word before them, with their ids.
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.marks = {mark: self._run([mark])[0] for mark in ".,;:!?" if len(parts(f" a{mark}")) == 2}
        # Byte-level tokenizers write a space in a token as this letter.
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Ids of each text and ``end_id``, packed."""
        # What is not cut at its spaces, and the first chunk of all others, is encoded as it is.
        heads, whole = [], []
        for text in texts.to_pylist():
            whole.append(not cut_at_spaces(text))
            heads.append(text if whole[-1] else text.partition(" ")[0])
        cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts) if any(whole) else texts, " ")
        borders = cut.offsets.to_numpy()
        later = np.ones(borders[-1], dtype=bool)
        later[borders[:-1]] = False
        chunks = cut.flatten().filter(pa.array(later)).dictionary_encode()
        distinct = self._recall(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())

        # A text is a row of packed runs: its head, its other chunks and the end id.
        end = np.array([end_id], dtype=self.packing).tobytes()
        runs = pa.array([*distinct, *self._run(heads), end], pa.large_binary())
        text = np.arange(len(heads))
        order = np.full(len(later) + len(heads), len(runs) - 1)
        order[np.flatnonzero(later) + np.repeat(text, np.diff(borders) - 1)] = chunks.indices
        order[borders[:-1] + text] = len(distinct) + text
        _, offsets, ids = runs.take(pa.array(order)).buffers()
        ends = np.frombuffer(offsets, np.int64)[borders + np.arange(len(borders))]
        return pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(ends), ids])

    def _recall(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of each chunk with its space; what is new is encoded now."""
        if len(self.known) > MAX_CHUNKS:  # keep this many older ones too, so that frequent chunks stay
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, chunks))
        new = {chunk for chunk, ids in zip(chunks, found, strict=True) if ids is None}
        again = self.older.keys() & new if self.older else set()
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        self._learn(new - again)
        return [self.known[chunk] if ids is None else ids for chunk, ids in zip(chunks, found, strict=True)]

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks, each with its space, joined to longer texts.

        Only the first token of a chunk begins with a space, which tells the chunks apart again.
        A chunk that ends in white space would run into the next space and is encoded alone.
        """
        marked = [chunk for chunk in chunks if chunk[-1:] in self.marks and chunk[:-1].isalpha()]
        if marked:  # such a word shares the ids of the word alone
            self._learn({chunk[:-1] for chunk in marked}.union(chunks).difference(marked, self.known))
            self.known.update((chunk, self.known[chunk[:-1]] + self.marks[chunk[-1]]) for chunk in marked)
            return
        alone = [chunk for chunk in chunks if not chunk or chunk[-1].isspace()]
        self.known.update(zip(alone, self._run([" " + chunk for chunk in alone]), strict=True))
        joined = list(chunks.difference(alone))
        for at in range(0, len(joined), JOINED):
            self._learn_joined(joined[at : at + JOINED])

    def _learn_joined(self, chunks: list[str]) -> None:
        coded = self.tokenizer.encode_batch_fast([" " + " ".join(chunks)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, dtype=self.packing)
        first = np.flatnonzero(self.spaced[ids])
        if len(first) != len(chunks):
            raise ValueError("the tokenizer does not begin a new piece at every single space")
        packed, ends = ids.tobytes(), [*(ids.itemsize * first[1:]).tolist(), ids.nbytes]
        begin = 0
        for chunk, end in zip(chunks, ends, strict=True):
            self.known[chunk] = packed[begin:end]
            begin = end

    def _run(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype=self.packing).tobytes() for one in coded]


@lru_cache(maxsize=1)
def _encoder(path: str, packing: str) -> Encoder:
    return Encoder(path, packing)


def _packing(path: str) -> str:
    """The shortest unsigned integers that hold every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def _encode_texts(path: str, packing: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = _encoder(path, packing).encode(pc.fill_null(part.column("text"), ""), end_id)
                more = np.bincount(np.frombuffer(ids.buffers()[2], dtype=packing), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
                columns = [part.column("doc_id"), ids.cast(pa.binary()), pa.nulls(len(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "counts"])
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])]
        yield pa.RecordBatch.from_arrays(last, ["doc_id", "ids", "counts"])

    return run


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for packed in batch.column("counts"):
            counts = np.frombuffer(packed.as_buffer(), dtype=np.int64)
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[: len(counts)] += counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])


def _write_blocks(packing: str, symbols: np.ndarray, lengths: np.ndarray, max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, first, shard = Code(symbols, lengths, max_bits), 0, 0
        docs: list[int | None] = []
        parts: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            payload, checkpoints = code.encode(np.concatenate(parts))
            row = [shard, first, docs, [len(p) for p in parts], checkpoints.tolist(), payload]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], f.type) for x, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS
            )

        size = 0
        for batch in batches:
            for doc, ids, at in zip(*(batch.column(c) for c in ("doc_id", "ids", "shard")), strict=True):
                shard = at.as_py()
                docs.append(doc.as_py())
                parts.append(np.frombuffer(ids.as_py(), dtype=packing))
                size += len(parts[-1])
                if size >= BLOCK:
                    yield packed()
                    first, docs, parts, size = first + size, [], [], 0
        if parts:
            yield packed()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    Each document is followed by ``end_id``. A NULL text counts as empty; NULL ids come first;
    rows that repeat an id are all written. Other columns are ignored. ``tokenizer`` is the file
    of a byte-level BPE tokenizer, by default the one in the folder TOKENIZER_DIR. The folder also
    keeps the uncoded ids (``ids``), with the counts that each task has made of them. Existing tables in
    ``folder`` are an error.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packing = _packing(tokenizer)
    docs.select("doc_id", "text").mapInArrow(
        _encode_texts(tokenizer, packing, end_id), "doc_id long, ids binary, counts binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/ids")
    written = spark.read.parquet(f"{folder}/ids")
    ids = written.where("counts is null")

    # Each task has also written how often it met each id. The sum has one row per id of the
    # vocabulary: small, whatever the size of the corpus.
    counts = (
        written.where("counts is not null")
        .select("counts")
        .mapInArrow(_sum_counts, "id long, count long")
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    ).toPandas().sort_values("id")
    symbols = counts["id"].to_numpy(np.int64)
    bits = max(MAX_BITS, int(max(len(symbols), 1)).bit_length())
    lengths = code_lengths(counts["count"].to_numpy(np.int64), bits)
    counts["length"] = lengths.astype(np.int32)
    spark.createDataFrame(counts, "id long, count long, length int").coalesce(1).write.parquet(f"{folder}/code")

    (
        ids.repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .select("doc_id", "ids", F.spark_partition_id().alias("shard"))
        .mapInArrow(_write_blocks(packing, symbols, lengths, bits), _BLOCKS_DDL)
        .write.option("compression", "none")
        .parquet(f"{folder}/blocks")
    )


def _read_blocks(symbols: np.ndarray, lengths: np.ndarray, max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths, max_bits)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = block["n_tokens"].values.to_numpy()
                checkpoints = block["checkpoints"].values.to_numpy()
                ids = code.decode(block["payload"].as_py(), checkpoints, int(sizes.sum()))
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                packed = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())]
                )
                starts = pa.array(block["start"].as_py() + ends - sizes)
                yield pa.RecordBatch.from_arrays([block["doc_ids"].values, starts, packed], ["doc_id", "start", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    code = spark.read.parquet(f"{folder}/code").select("id", "length").toPandas()
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each task that wrote blocks.
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("size"))
    starts = shards.select(
        "shard", (F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("shard")) - F.col("size")).alias("before")
    )
    symbols, lengths = code["id"].to_numpy(np.int64), code["length"].to_numpy(np.int64)
    bits = max(MAX_BITS, int(max(len(symbols), 1)).bit_length())
    return (
        blocks.join(F.broadcast(starts), "shard")
        .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "n_tokens", "checkpoints", "payload")
        .mapInArrow(_read_blocks(symbols, lengths, bits), "doc_id long, start long, ids binary")
    )
