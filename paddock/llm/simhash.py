"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly.

Similar texts get fingerprints that differ in few bits. All pairs of fingerprints within
``RADIUS`` bits are found, none by chance: four quarters cannot all differ in three bits, so two
such fingerprints agree in a quarter, and by the same argument in a quarter of what is left. A
bucket holds the fingerprints that agree so far (28 bits). Each bucket is compared in tiles, with
exclusive-or and bit counts in numpy. Tiles are ordered by population count: two fingerprints
differ in at least as many bits as their counts do, so pairs of tiles whose counts lie further
apart than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import kept

WORDS = 3
SEED = 42
RADIUS = 3

# Fingerprints in a tile, and in each of the two parts of a bucket that one row brings together.
TILE = 1024
PART = 16_384

# Hashes whose bits are counted at a time.
STEP = 65_536


def fingerprint(text: str, words: int = WORDS) -> int:
    """The bits set in more than half of the hashes of all runs of ``words`` words, repeats included.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words is one
    run; one without words has the fingerprint zero.
    """
    tokens = text.encode("utf-8").lower().split()
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    size = min(words, len(tokens))
    starts = np.concatenate([[0], ends[: len(ends) - size] + 1]).tolist()
    runs = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), ">u8", len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[at : at + STEP].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words) for text in batch.column("text")]
            bits = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return run


def bucket_keys(bits: Column) -> list[Column]:
    """Sixteen keys of a fingerprint; two within three bits of each other have one in common."""
    keys = []
    for quarter in range(4):
        at = 16 * quarter
        same = F.shiftrightunsigned(bits, at).bitwiseAND(0xFFFF)
        above = F.shiftleft(F.shiftrightunsigned(bits, at + 16), at) if at < 48 else F.lit(0).cast("long")
        rest = above.bitwiseOR(bits.bitwiseAND((1 << at) - 1))
        for part in range(4):
            also = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(0xFFF)
            key = F.shiftleft(same, 12).bitwiseOR(also)
            keys.append(key.bitwiseOR(F.lit((4 * quarter + part) << 28).cast("long")))
    return keys


def tiled_links(bits: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the first one that links of at most ``radius`` bits lead to."""
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    bits = bits[order]
    ones = np.bitwise_count(bits).astype(np.int16)
    root = np.arange(len(bits))
    for a in range(0, len(bits), tile):
        for b in range(a, len(bits), tile):
            if ones[b] - ones[min(a + tile, len(bits)) - 1] > radius:
                break  # all further tiles have even more ones
            apart = np.bitwise_count(bits[a : a + tile, None] ^ bits[None, b : b + tile])
            i, j = np.nonzero(apart <= radius)
            _join(root, i + a, j + b)
    # Name each group by its first member in the order given.
    first = np.full(len(bits), len(bits))
    np.minimum.at(first, root, order)
    found = np.empty_like(root)
    found[order] = first[root]
    return found


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give both ends of every link the same root."""
    while True:
        a, b = root[i], root[j]
        differ = a != b
        if not differ.any():
            return
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(radius: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), dtype=np.uint64)]
            for members in batch.column("members"):
                bits = members.values.to_numpy().view(np.uint64)
                root = tiled_links(bits, radius)
                moved = np.flatnonzero(root != np.arange(len(root)))
                links.append(np.stack([bits[moved], bits[root[moved]]]))
            a, b = np.concatenate(links, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_copies(docs: DataFrame, words: int = WORDS, part: int = PART) -> DataFrame:
    """Group documents that chains of fingerprints at most ``RADIUS`` bits apart connect.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest id of its group). NULL, empty and blank texts have the
    fingerprint zero and are linked like any other. Fingerprints alone decide on groups, also for
    rows that repeat an id and for those with a NULL id; a group without any id has a NULL
    ``component_id``. Other columns are ignored.
    """
    prints = kept(docs.select("doc_id", "text").mapInArrow(_fingerprints(words), "doc_id long, bits long"))
    # Equal fingerprints need no comparison.
    distinct = kept(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    entries = distinct.select("bits", F.explode(F.array(*bucket_keys(F.col("bits")))).alias("key"))
    buckets = (
        entries.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / part).alias("parts"))
    )
    # A large bucket is cut into parts, and each row brings two of them together.
    own, other = F.pmod(F.xxhash64("bits"), F.col("parts")), F.col("other")
    members = (
        entries.join(buckets, "key")
        .select("bits", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("key", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
        .agg(F.collect_list("bits").alias("members"))
    )
    groups = components(members.select("members").mapInArrow(_compare(RADIUS), "a long, b long"))

    grouped = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("bits", "component_id")
    return prints.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
