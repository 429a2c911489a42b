"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import kept

# Tasks that the links of one id are spread over.
PARTS = 64


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``node``, ``component``.

    ``links`` has two id columns, ``a`` and ``b``; order, repeats and links to itself do not
    matter. Every round hangs the neighbours of each id on the smallest one, first the larger
    neighbours, then the smaller ones, until all components are stars around their smallest id.
    The number of rounds grows with the logarithm of a component's width. The links of an id are
    dealt out over ``PARTS`` tasks, so one that is linked with a large share of all is no hot key.
    """
    edges = kept(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    seen = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        )
        smaller = _with_lowest(larger).select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")
        )
        edges = kept(smaller.distinct())
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour of ``u`` in column ``low``."""
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    # At most PARTS rows of an id meet in this window.
    parts = dealt.groupBy("u", "part").agg(F.min("v").alias("low"))
    lowest = parts.withColumn("low", F.min("low").over(Window.partitionBy("u")))
    return dealt.join(lowest, ["u", "part"]).select("u", "v", "low")


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a round has changed any edge."""
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.cast("decimal(20,0)"))).first())
