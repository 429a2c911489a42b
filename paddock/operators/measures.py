"""Aggregate measures the reports share.

All are built-in aggregates, planned as partial (map-side) aggregation before
the shuffle, so a key holding many rows reaches the final task as one partial
row per task. Exact distinct counts are planned as two aggregations, the first
keyed by (group, distinct value), so a large group is spread by its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import is_win


def dominance_measures(points_col: str = "calculated_points") -> list[Column]:
    """total_races = rows, total_points = sum of the score, average_points = its mean."""
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.sum(points_col).cast("bigint").alias("total_points"),
        F.avg(points_col).alias("average_points"),
    ]


def dominance(
    df: DataFrame,
    keys: Sequence[str],
    min_races: int | None = None,
    points_col: str = "calculated_points",
) -> DataFrame:
    """Dominance measures per group, keeping groups with at least ``min_races`` rows."""
    grouped = df.groupBy(*keys).agg(*dominance_measures(points_col))
    if min_races is not None:
        grouped = grouped.filter(F.col("total_races") >= F.lit(min_races))
    return grouped


def points_and_races() -> list[Column]:
    """total_points = sum of points; number_of_races = distinct non-NULL race names."""
    return [
        F.sum("points").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    ]


def standings_measures() -> list[Column]:
    """total_points and wins (rows with position 1; 0 when there are none)."""
    return [
        F.sum("points").alias("total_points"),
        F.count(is_win("position")).alias("wins"),
    ]


STATISTICS = ("count", "mean", "stddev", "min", "max")


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, as doubles.

    Same statistics as ``DataFrame.describe`` but typed: one global aggregation
    (partial per task), then the single result row is turned into five rows.
    NULLs are ignored; a column without values has count 0 and NULL otherwise.
    """
    aggs = []
    for c in columns:
        value = F.col(c).cast("double")
        aggs += [
            F.count(value).cast("double").alias(f"{c}__count"),
            F.avg(value).alias(f"{c}__mean"),
            F.stddev_samp(value).alias(f"{c}__stddev"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(stat).alias("statistic"),
            *[F.col(f"{c}__{stat}").alias(c) for c in columns],
        )
        for stat in STATISTICS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
