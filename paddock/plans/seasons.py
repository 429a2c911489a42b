"""How a season unfolds: the title race round by round, and drivers of one team compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def championship_progression(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each driver's points, place and gap to the leader after each round they entered.

    Drivers who miss a round keep their total and their place in the order. Their total is
    carried to the rounds they missed only if it is above zero: no other total puts a driver
    further back. Races of a season with the same round number form one round.
    """
    entered = (
        results.select("race_id", "driver_id", "points")
        .join(races.select("race_id", "race_year", "round"), "race_id")
        .groupBy("race_year", "round", "driver_id")
        .agg(F.sum("points").cast("double").alias("round_points"))
    )
    season = Window.partitionBy("race_year", "driver_id").orderBy("round")
    totals = entered.withColumn("total_points", F.sum("round_points").over(season)).withColumn(
        "next_round", F.lead("round").over(season)
    )
    rounds = races.groupBy("race_year").agg(F.collect_set("round").alias("rounds"))
    missed = F.filter(
        "rounds",
        lambda r: (F.col("total_points") > 0)
        & (r > F.col("round"))
        & (F.col("next_round").isNull() | (r < F.col("next_round"))),
    )
    standing = totals.join(rounds, "race_year").select(
        "race_year",
        F.explode(F.concat(F.array("round"), missed)).alias("after_round"),
        "round",
        "driver_id",
        "round_points",
        "total_points",
    )
    order = Window.partitionBy("race_year", "after_round")
    placed = standing.select(
        "*",
        F.rank().over(order.orderBy(F.desc("total_points"))).alias("place"),
        (F.max("total_points").over(order) - F.col("total_points")).alias("points_behind"),
    ).where("round = after_round")
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return placed.join(names, "driver_id", "left").select(
        "race_year", "round", "driver_id", "driver_name", "round_points", "total_points", "place", "points_behind"
    )


def _ahead(column: str, one: str, other: str) -> Column:
    """Rows in which ``one`` has the smaller value; NULLs and ties put nobody ahead."""
    return F.count_if(F.col(f"{one}.{column}") < F.col(f"{other}.{column}"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For each season, team and pair of teammates: who finished, started and scored better.

    A driver with several results for one team in a race counts once, with the best position,
    the best grid slot (0 is a start from the pit lane and no slot) and all points. A team
    enters a handful of cars in a race, so pairing them adds few rows.
    """
    cars = results.groupBy("race_id", "constructor_id", "driver_id").agg(
        F.min("position").alias("position"),
        F.min(F.when(F.col("grid") > 0, F.col("grid"))).alias("grid"),
        F.sum("points").cast("double").alias("points"),
    )
    same_team = ["race_id", "constructor_id"]
    pairs = (
        cars.select(*same_team, F.struct("driver_id", "position", "grid", "points").alias("a"))
        .join(cars.select(*same_team, F.struct("driver_id", "position", "grid", "points").alias("b")), same_team)
        .where("a.driver_id < b.driver_id")
    )
    return (
        pairs.join(races.select("race_id", "race_year"), "race_id")
        .groupBy(
            "race_year",
            "constructor_id",
            F.col("a.driver_id").alias("driver_id"),
            F.col("b.driver_id").alias("teammate_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("races"),
            _ahead("position", "a", "b").alias("driver_finished_ahead"),
            _ahead("position", "b", "a").alias("teammate_finished_ahead"),
            _ahead("grid", "a", "b").alias("driver_started_ahead"),
            _ahead("grid", "b", "a").alias("teammate_started_ahead"),
            F.sum("a.points").alias("driver_points"),
            F.sum("b.points").alias("teammate_points"),
        )
    )


def standings_rollup(race_results: DataFrame) -> DataFrame:
    """Points, wins and results by season, team and driver, with all subtotals in one table.

    ``level`` names what a row adds up: a ``driver`` in a team, a ``team``, a ``season`` or ``all``.
    It also tells a driver without a name from the subtotal of the team. Results are summed per
    driver first, so subtotals are made from these few rows and the results are read once.
    """
    groups = ["race_year", "team", "driver_name"]
    per_driver = race_results.groupBy(*groups).agg(
        F.sum("points").cast("double").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count(F.lit(1)).alias("results"),
    )
    # A bit for each column that a row does not group by.
    folded = F.grouping_id()
    level = F.when(folded == 0, "driver").when(folded == 1, "team").when(folded == 3, "season").otherwise("all")
    return (
        per_driver.rollup(*groups)
        .agg(
            level.alias("level"),
            F.sum("points").alias("total_points"),
            F.sum("wins").alias("wins"),
            F.sum("results").alias("results"),
        )
        .select("level", *groups, "total_points", "wins", "results")
    )
