"""Ranking without funnelling a whole ranking into one task.

``rank() OVER (ORDER BY v DESC)`` with no partition key, or with a key that may
hold a large share of the rows (one season, say), is planned by Spark as a
window over a single partition. ``rank_desc`` computes the same numbers in a
distributed way:

1. The rows to rank are checkpointed to the shared folder once, so the plan that
   produced them (joins, aggregations) runs once, and every later step reads the
   same rows.
2. Rows are counted per (key, value): one row per distinct value, combined
   map-side, so many rows tied on one value (every driver on zero points) become
   one row.
3. Those counts are range-partitioned by (key, value descending) and sorted
   within each partition. A key group may span several partitions; a hot key is
   spread over as many as its size needs. This split is checkpointed too, so
   both uses below see exactly the same partitions (and it survives lost
   executors).
4. Inside each partition, a running sum gives the rows of the same key with a
   larger value held by that partition.
5. Per (partition, key) totals, summed over the earlier partitions of the same
   key, give the rows held before it. That table has at most one row per
   (partition, key) pair.
6. rank = 1 + both counts, joined back to the rows on (key, value); adaptive
   execution splits a hot (key, value) in that join.

``within_top_k`` keeps the rows with rank <= k: it finds each group's k-th value
from a per-partition-limited ``row_number`` window (at most k rows per partition
move) and keeps the rows at or above it. ``top_k_by_rank`` ranks those rows with
``rank_desc``, so even a huge tie at the boundary is never funnelled into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

_N = "_rank_rows"
_PART = "_rank_part"
_BEFORE = "_rank_before_in_part"
_OFFSET = "_rank_before_part"
_RANK = "_rank_top"


def rank_desc(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = rank() over (partition by ``partition_cols`` order by ``order_col`` desc).

    Same numbers as Spark's ``rank``: 1 plus the rows of the same partition key
    with a larger value; ties share a rank and the next rank is skipped. NULL
    values rank last, NULL keys form their own group.
    """
    keys = list(partition_cols)
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)

    value_order = F.col(order_col).desc_nulls_last()
    ordering = [F.col(k).asc_nulls_first() for k in keys] + [value_order]
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias(_N))
    split = (
        counts.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    before_in_part = Window.partitionBy(_PART, *keys).orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = split.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(before_in_part), F.lit(0)))

    earlier_parts = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        split.groupBy(_PART, *keys)
        .agg(F.sum(_N).alias(_N))
        .withColumn(_OFFSET, F.coalesce(F.sum(_N).over(earlier_parts), F.lit(0)))
        .drop(_N)
    )

    local, offsets = local.alias("_local"), offsets.alias("_offsets")
    ranks = local.join(offsets, on=_same("_local", "_offsets", [_PART, *keys])).select(
        *[F.col(f"_local.{c}") for c in [*keys, order_col]],
        (F.lit(1) + F.col(_OFFSET) + F.col(_BEFORE)).cast("int").alias(rank_col),
    )
    rows, lookup = df.alias("_rows"), ranks.alias("_ranks")
    cond = _same("_rows", "_ranks", [*keys, order_col])
    return rows.join(lookup, on=cond, how="left").select("_rows.*", F.col(f"_ranks.{rank_col}"))


def _same(left: str, right: str, cols: Sequence[str]):
    """Null-safe equality on ``cols`` between two aliased sides (NULL keys are a group too)."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def top_k_by_rank(
    df: DataFrame,
    order_col: str,
    k: int,
    rank_col: str = "rank",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Rows whose rank by ``order_col`` (descending) is at most ``k``, with that rank.

    Ties at the boundary all stay, so more than k rows can come back; ``limit(k)``
    would cut them. The plan is the same for every ``k``.
    """
    return rank_desc(df, order_col, partition_cols, rank_col).filter(F.col(rank_col) <= F.lit(k))


def within_top_k(
    df: DataFrame,
    order_col: str,
    k: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """The rows of ``top_k_by_rank`` without their rank."""
    return top_k_by_rank(df, order_col, k, _RANK, partition_cols).drop(_RANK)
