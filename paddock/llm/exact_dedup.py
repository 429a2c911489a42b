"""Exact deduplication that never shuffles the copies of a very frequent text.

A text copied a million times would send a million rows to one task. A Misra-Gries
pass (``DataFrame.freqItems``) names every digest that may hold at least a share
``support`` of the rows, never more than ``1 / support`` of them. Those candidates are
counted exactly; the ones that are truly frequent are broadcast, so their copies are
resolved where they are read. All other digests, none of them frequent, are grouped by
an ordinary shuffle of (id, digest) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import kept

# Share of all rows from which a text counts as frequent. At most 1 / SUPPORT digests are
# broadcast (about 100 bytes each), whatever the size of the table.
SUPPORT = 0.001


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL as the empty text."""
    # A lone space is already what it would become, so only the other runs are rewritten.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def copy_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Group documents whose texts are equal after :func:`normalised`.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id of its
    group), ``group_size``, ``kept`` and ``text_sha256``. Other columns of ``docs`` are
    ignored. A NULL or blank text is a text like any other (all NULL and empty ones are
    copies of each other). A NULL id ranks after every other; a group with no other id has
    a NULL ``keep_id`` and stays. Rows that repeat both id and text are marked alike.
    """
    digests = kept(
        docs.select(F.col("doc_id"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    )
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    candidates = digests.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    least = support * digests.count()
    frequent = kept(
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(*group)
        .where(F.col("group_size") >= F.greatest(F.lit(2.0), F.lit(least)))
    )

    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rare = marked.where(F.col("group_size").isNull()).select(
        "doc_id",
        "text_sha256",
        F.min("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    return (
        marked.where(F.col("group_size").isNotNull())
        .select(*rare.columns)
        .unionAll(rare)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest ``doc_id``.

    All columns stay as they are. Where the smallest id comes with the same text more than
    once, one of those rows stays.
    """
    stay = copy_groups(docs, support).where("kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("doc_id").alias("_id"),
        F.sha2(normalised(F.col("text")), 256).alias("_digest"),
    )
    same = [
        F.col("_id").eqNullSafe(F.col("doc_id")),
        F.col("_digest") == F.col("text_sha256"),
    ]
    return (
        rows.join(stay, same, "left_semi")
        .dropDuplicates(["_id", "_digest"])
        .select("_row.*")
    )
