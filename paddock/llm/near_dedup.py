"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each random permutation of all shingles it
keeps both its smallest and its largest value: either agrees between two sets with the
probability of their Jaccard similarity, so one pass of hashing gives two signature values.
Signatures are cut into bands; sets that agree in a band are compared in full.

Documents with equal sets are represented by one of them first, so thousands of copies cost one
comparison. The sets of a bucket are compared in blocks: a task multiplies the incidence matrix of
a block with itself and returns only as many links as hold its documents together. A bucket of
more than one block takes two steps. First every block is compared together with a few pivots of
the bucket, which connects nearly all near copies of one text. Then the sets outside the bucket's
largest group are compared with all others. Two sets that are already connected need no link, so
nothing is lost and nothing is capped; only sets that share a bucket without being similar still
cost a comparison per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.hashing import mixed, window_hashes, word_hashes
from paddock.llm.tables import kept

WORDS = 5
PERCENT = 80

# Values in a band, and the chance that two sets just similar enough share no band.
ROWS = 4
MISSED = 1e-5

# Sets in a block, about how many pivots join each block of a large bucket, and shingles that are
# compared at a time.
BLOCK = 256
PIVOTS = 32

# Most rows of the broadcast that finds the few documents to compare again.
SLOTS = 2**20
COLUMNS = 4096

_SKETCH = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]
)
_SKETCH_DDL = "doc_id long, n_shingles long, digest binary, bands array<long>"


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct 64-bit shingle hashes of ``text``, sorted.

    A-Z count as lower case and words end at ASCII white space. A text with fewer than ``words``
    words is one shingle; one without words has none.
    """
    tokens = text.encode("utf-8").lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    return np.unique(window_hashes(word_hashes(tokens), min(words, len(tokens))))


def _multipliers(bands: int) -> np.ndarray:
    odd = np.random.default_rng(20).integers(0, 2**63, bands * ROWS // 2, dtype=np.uint64)
    return (odd * np.uint64(2) + np.uint64(1))[:, None]


def signature_bands(sets: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One hash per band of the smallest and largest values of a shingle set."""
    low, high = [], []
    for at in range(0, len(sets), 65_536):
        values = sets[at : at + 65_536] * multipliers
        low.append(values.min(axis=1))
        high.append(values.max(axis=1))
    values = np.concatenate([np.min(low, axis=0), np.max(high, axis=0)]).reshape(-1, ROWS)
    keys = np.zeros(len(values), dtype=np.uint64)
    for column in values.T:
        keys = mixed(keys + column)
    return keys


def _sketch(words: int, bands: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers(bands)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py() or "", words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(signature_bands(found, multipliers).view(np.int64) if len(found) else None)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), keys]
            columns[3] = pa.array(keys, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, schema=_SKETCH)

    return run


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of at least ``percent`` similarity lead to."""
    n, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two sets or more count for an intersection.
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((n, COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root[None, :], n).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


def _compare(words: int, percent: int):
    def run(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("doc_id")
        ids = unit.column("doc_id").to_numpy()
        root = linked_to([shingles(text.as_py() or "", words) for text in unit.column("text")], percent)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return run


def _compared(docs: DataFrame, units: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the similar documents of each unit (``doc_id``, ``band``, ``key``, ``i``, ``j``)."""
    texts = docs.select("doc_id", "text").dropDuplicates(["doc_id"])
    units = units.join(texts, "doc_id").groupBy("band", "key", "i", "j")
    return units.applyInArrow(_compare(words, percent), "a long, b long")


def _with_ids_of(docs: DataFrame, units: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of all documents in ``units``, and of others that share a slot.

    The slots are few enough to broadcast at any size, so other texts need not be shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    slots = units.select(slot.alias("slot")).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(slots), slot == F.col("slot"), "left_semi")


def _dealt(blocks: Column) -> Column:
    """A block number for a member of a bucket; each band deals them out differently."""
    return F.pmod(F.xxhash64("doc_id", "band"), blocks)


def _first_units(members: DataFrame) -> DataFrame:
    """Each block of a bucket as a unit, with the bucket's pivots in every one of them."""
    blocks = F.col("blocks")
    pivot = F.pmod(F.xxhash64("band", "doc_id"), F.ceil(blocks * BLOCK / PIVOTS)) == 0
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    unit = F.explode(F.when(pivot, every).otherwise(F.array(_dealt(blocks))))
    return members.select("doc_id", "band", "key", unit.alias("i")).withColumn("j", F.col("i"))


def _units_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Units that bring each member outside its bucket's largest group together with all others.

    The members outside fill the first blocks of the bucket, the largest group the rest. Units
    are pairs of blocks, without those of two blocks of the largest group.
    """
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "band", "key", F.coalesce("component", "doc_id").alias("component")
    )
    largest = (
        placed.groupBy("band", "key", "component")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("band", "key")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("members"))
        .where("members > top.size")
        .select(
            "band",
            "key",
            F.col("top.component").alias("largest"),
            F.ceil((F.col("members") - F.col("top.size")) / BLOCK).alias("outside"),
            F.ceil(F.col("top.size") / BLOCK).alias("inside"),
        )
    )
    joined, outside, inside = F.col("component") == F.col("largest"), F.col("outside"), F.col("inside")
    own = F.when(joined, outside + _dealt(inside)).otherwise(_dealt(outside))
    last = F.when(joined, outside).otherwise(outside + inside) - 1
    return (
        placed.join(largest, ["band", "key"])
        .select("doc_id", "band", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("doc_id", "band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that chains of links of at least ``percent`` Jaccard similarity connect.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether it is that one). Two sets at exactly the
    threshold miss each other with probability ``MISSED``, more similar ones less often. NULL,
    empty and blank texts are linked with nothing, nor are rows with a NULL id, which are kept.
    Rows that repeat an id are one document. Other columns are ignored.
    """
    bands = 2 * ceil(log(MISSED) / log(1 - (percent / 100) ** ROWS) / 2)
    sketches = kept(docs.select("doc_id", "text").mapInArrow(_sketch(words, bands), _SKETCH_DDL))
    sets = (
        sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"))
    )
    entries = kept(sets.select("doc_id", F.posexplode("bands").alias("band", "key")))

    # Similar documents meet in most bands; buckets with the same members are compared once.
    member = F.xxhash64("doc_id")
    buckets = (
        entries.groupBy("band", "key")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.bit_xor(member).alias("mark"),
            F.sum(F.col("doc_id").cast("decimal(20,0)")).alias("total"),
        )
        .where("members > 1")
        .groupBy("members", "mark", "total")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.band", "bucket.key", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    )
    members = entries.join(buckets, ["band", "key"])
    links = kept(_compared(docs, _first_units(members), words, percent))
    groups = kept(components(links))
    apart = kept(_units_apart(members.where("blocks > 1"), groups))
    if not apart.isEmpty():
        groups = components(links.unionAll(_compared(_with_ids_of(docs, apart), apart, words, percent)))

    representative = sets.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left")
    found = representative.select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(found, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    All columns stay as they are. Documents that are linked with nothing stay, those without an
    id or text too; rows that repeat an id stay or go together.
    """
    gone = near_copies(docs, words, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return rows.join(gone, F.col("_row.doc_id") == F.col("_gone"), "left_anti").select("_row.*")
