"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish
time is the number of tokens its source has given up to and including it, divided by the
source's target: at virtual time t every source has given the share t of its target.
Taking documents by finish time therefore mixes the sources in proportion at every point of
the stream, and the total budget, the sum of the targets, is spent at virtual time 1. A source whose target exceeds its size
is queued a second time behind itself.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import WORD, kept

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2

_SOURCE = ("source", "named")
_SLICE = (*_SOURCE, "lap", "slice")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET
) -> DataFrame:
    """Tokens each source should give: the columns of ``sizes`` and ``target``.

    ``sizes`` has one row per source: ``source`` (the empty text where it is NULL), ``named``
    (false for NULL) and ``source_size``. The sources in code-point order, NULL last, take ``weights`` in turn and share ``budget`` times the total size. No
    target exceeds ``MAX_REPEATS`` times its source; what that leaves over is shared by weight
    among the others.
    """
    code_point_order = (F.desc("named"), F.asc("source"))
    whole = Window.partitionBy(F.lit(0))
    ordered = whole.orderBy(*code_point_order)
    turn = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    rows = (
        sizes.withColumn("weight", turn)
        .withColumn("cap", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
        .withColumn("share", F.lit(budget) * F.sum("source_size").over(whole))
    )
    # Going from the source that fills up first, a source is full when an even share of what
    # the fuller ones leave would exceed its cap.
    fullest = whole.orderBy(F.col("cap") / F.col("weight"), *code_point_order)
    left = F.col("share") - (F.sum("cap").over(fullest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    weight_left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("full", left * F.col("weight") >= F.col("cap") * weight_left)
    full_cap = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    return rows.withColumn(
        "target",
        F.when(F.col("full"), F.col("cap")).otherwise(
            (F.col("share") - full_cap) * F.col("weight") / open_weight
        ),
    ).select(*_SOURCE, "source_size", "target")


def schedule(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    seed: int = 17,
) -> DataFrame:
    """When each document of ``docs`` is due in the mix, and how many of its words the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``finish`` (virtual time of its first turn), ``copies`` (0 to
    ``MAX_REPEATS``) and ``taken`` = ``copies * size``. Documents are taken whole. One that would
    carry its source past the target is passed over and those behind it move up, so in the end no
    turn is left that would still fit. A document that is not taken has the time at which it would
    have finished if none were passed over. The order depends only on the ids and ``seed``. A NULL
    source is a source of its own; documents without words are never taken and have no finish
    time; rows that repeat an id are scheduled one by one.
    """
    return _times(docs, weights, budget, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce(F.get("times", F.lit(0)), "unhindered").alias("finish"),
        F.size("times").alias("copies"),
        (F.size("times") * F.col("size")).cast("long").alias("taken"),
    )


def _times(docs: DataFrame, weights: tuple[int, ...], budget: float, seed: int) -> DataFrame:
    """Each row of ``docs`` with ``times``, the virtual finish times of the turns it is taken in."""
    rows = kept(
        docs.select(
            F.col("doc_id"),
            F.coalesce(F.col("source"), F.lit("")).alias("source"),
            F.col("source").isNotNull().alias("named"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id")).alias("turn"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Slices of the shuffled order: their number and their length both grow with the square
    # root of the table, so no running sum passes through one task, however large a source is.
    slices = max(1, isqrt(rows.count()))
    rows = rows.withColumn(
        "slice", F.floor((F.col("turn") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(slices))
    )
    totals = kept(rows.groupBy(*_SOURCE, "slice").agg(F.sum("size").alias("slice_size")))
    targets = source_targets(totals.groupBy(*_SOURCE).agg(F.sum("slice_size").alias("source_size")), weights, budget)
    starts = totals.select(*_SOURCE, "slice").join(targets, [*_SOURCE])
    left = (
        rows.join(starts, [*_SOURCE, "slice"])
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("given", F.lit(0).cast("long"))
    )
    result = ("row", "doc_id", "size", "source_size", "target", "finish", "fits")
    due = _next_turns(left)
    seen = due.select(*result)
    # Each pass ends at a turn that does not fit; the next one goes on with the turns that do.
    while not (left := _still_fit(due)).isEmpty():
        due = _next_turns(left)
        seen = seen.unionAll(due.where("fits").select(*result))
    return seen.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sort_array(F.collect_list(F.when(F.col("fits"), F.col("finish")))).alias("times"),
        F.min("finish").alias("unhindered"),
    )


def _next_turns(left: DataFrame) -> DataFrame:
    """The turns ``left`` with ``up_to``, the words given by then, ``finish``, and whether it ``fits``."""
    in_slice = Window.partitionBy(*_SLICE).orderBy("turn", "doc_id", "size", "row")
    earlier = Window.partitionBy(*_SOURCE).orderBy("lap", "slice")
    before = (
        left.groupBy(*_SLICE)
        .agg(F.sum("size").alias("slice_size"))
        .select(*_SLICE, (F.sum("slice_size").over(earlier) - F.col("slice_size")).alias("before"))
    )
    up_to = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    return kept(
        left.withColumn("up_to", up_to)
        .join(before, [*_SLICE])
        .withColumn("up_to", F.col("given") + F.col("before") + F.col("up_to"))
        .withColumn("finish", F.when(F.col("size") > 0, F.col("up_to") / F.col("target")))
        .withColumn("fits", F.coalesce(F.col("finish") <= 1.0, F.lit(False)))
        .drop("before")
    )


def _still_fit(due: DataFrame) -> DataFrame:
    """The turns of ``due`` that were not taken, but fit under the target after those that were."""
    by_slice = due.groupBy(*_SLICE).agg(
        F.max(F.when(F.col("fits"), F.col("up_to"))).alias("up_to"), F.max("given").alias("given")
    )
    whole = Window.partitionBy(*_SOURCE)
    given = F.coalesce(F.max("up_to").over(whole), F.col("given"))
    # Joined slice by slice, so that a large source is spread over many tasks.
    return (
        due.where(~F.col("fits") & (F.col("size") > 0))
        .drop("given", "up_to", "finish", "fits")
        .join(by_slice.select(*_SLICE, given.alias("given")), [*_SLICE])
        .where((F.col("given") + F.col("size")) / F.col("target") <= 1.0)
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    seed: int = 17,
) -> DataFrame:
    """The mixed stream itself: ``docs`` in the order of the mix, a document taken twice as two rows.

    The columns are those of ``docs``. Rows that share an id, or have none, are taken alike: as
    often as the one of them that is taken most.
    """
    turns = (
        _times(docs, weights, budget, seed)
        .where(F.size("times") > 0)
        .groupBy("doc_id")
        .agg(F.max(F.struct(F.size("times").alias("copies"), "times")).alias("due"))
        .select("doc_id", F.explode("due.times").alias("finish"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (
        rows.join(turns, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .orderBy("finish", "doc_id")
        .select("row.*")
    )
