"""Careers across seasons and teams: scoring streaks, and how teammates link drivers of all eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir


def scoring_streaks(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each driver's longest unbroken run of races with points; the earliest of equally long ones.

    Only races that the driver entered count. Drivers who never scored have a streak of 0 races
    without a first and last race. Results become one row per driver and race before the runs are
    numbered, so no driver has more rows than there are races.
    """
    entered = (
        results.groupBy("race_id", "driver_id")
        .agg(F.sum("points").cast("double").alias("points"))
        .join(races.select("race_id", "race_year", "round"), "race_id")
    )
    career = Window.partitionBy("driver_id").orderBy("race_year", "round", "race_id")
    scored = F.coalesce(F.col("points") > 0, F.lit(False))
    race = F.when(scored, F.struct("race_year", "round", "race_id"))
    # A race without points starts a new run, of which it is no part.
    runs = (
        entered.withColumn("run", F.count_if(~scored).over(career))
        .groupBy("driver_id", "run")
        .agg(
            F.count_if(scored).alias("races"),
            F.coalesce(F.sum(F.when(scored, F.col("points"))), F.lit(0.0)).alias("points"),
            F.min(race).alias("first"),
            F.max(race).alias("last"),
        )
    )
    longest = F.max(F.struct("races", (-F.col("run")).alias("earliest"), "points", "first", "last"))
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (
        runs.groupBy("driver_id")
        .agg(longest.alias("streak"))
        .join(names, "driver_id", "left")
        .select(
            "driver_id",
            "driver_name",
            "streak.races",
            "streak.points",
            F.col("streak.first.race_id").alias("first_race_id"),
            F.col("streak.first.race_year").alias("first_year"),
            F.col("streak.last.race_id").alias("last_race_id"),
            F.col("streak.last.race_year").alias("last_year"),
        )
    )


def teammate_distance(
    results: DataFrame, races: DataFrame, drivers: DataFrame, from_driver_id: int = 1
) -> DataFrame:
    """The fewest teammate links that lead from one driver to every other, NULL where none do.

    Teammates drove for the same team in the same race. The search widens by one link a step: from
    the drivers reached last to the teams they raced for, and on to everyone in these, without
    pairing drivers. It takes as many steps as the longest of the shortest chains has links.
    """
    ensure_checkpoint_dir(results.sparkSession)
    team = ["race_id", "constructor_id"]
    entries = (
        results.select("driver_id", *team)
        .distinct()
        .join(races.select("race_id"), "race_id", "left_semi")
        .checkpoint()
    )
    everyone = entries.select("driver_id").distinct()
    latest = everyone.where(F.col("driver_id") == from_driver_id).withColumn("distance", F.lit(0)).checkpoint()
    reached, steps = latest, 0
    while not latest.isEmpty():
        steps += 1
        teams = entries.join(latest, "driver_id", "left_semi").select(*team).distinct()
        latest = (
            entries.join(teams, team, "left_semi")
            .select("driver_id")
            .distinct()
            .join(reached, "driver_id", "left_anti")
            .withColumn("distance", F.lit(steps))
            .checkpoint()
        )
        reached = reached.unionAll(latest)
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (
        everyone.join(reached, "driver_id", "left")
        .join(names, "driver_id", "left")
        .select("driver_id", "driver_name", "distance")
    )
