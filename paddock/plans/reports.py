"""Reports over the presentation tables.

Standings and season totals read ``race_results``; dominance reports read
``calculated_race_results``. Groups use names, not ids: namesakes merge, case
and spaces distinguish names, and a NULL name forms its own group. Rankings use
the skew-safe ``rank_desc`` and ``top_k_by_rank``.

Final sorts are global (range-partitioned) sorts on the measure, followed by
the group keys as tie-breakers: equal measures may come in any order, and the
tie-breakers make the order repeatable and let the range split spread many rows
with one value (drivers on zero points) over several tasks, where equal sort
keys alone would all land in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.measures import dominance, points_and_races, standings_measures
from paddock.operators.ranking import rank_desc, top_k_by_rank, within_top_k
from paddock.settings import ensure_checkpoint_dir


# -- race_results reports ---------------------------------------------------------------


def season_rows(race_results: DataFrame, race_year: int) -> DataFrame:
    """The race_results rows of one season."""
    return race_results.filter(F.col("race_year") == F.lit(race_year))


def race_classification(race_results: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """The rows of one named race in one season, highest points first.

    The name must match exactly; several races of a season sharing the name all
    come back.
    """
    return (
        season_rows(race_results, race_year)
        .filter(F.col("race_name") == F.lit(race_name))
        .orderBy(
            F.col("points").desc_nulls_last(),
            F.col("position").asc_nulls_last(),
            "driver_name",
            "team",
            "race_date",
        )
    )


def season_totals(race_results: DataFrame, race_year: int) -> DataFrame:
    """One row: distinct race names and total points of one season."""
    return season_rows(race_results, race_year).agg(
        F.count_distinct("race_name").alias("number_of_races"),
        F.sum("points").alias("total_points"),
    )


def driver_season_totals(race_results: DataFrame, race_year: int, driver_name: str) -> DataFrame:
    """One row: one driver's total points and distinct race names in one season.

    total_points is NULL and number_of_races 0 when no row matches.
    """
    rows = season_rows(race_results, race_year).filter(F.col("driver_name") == F.lit(driver_name))
    return rows.agg(*points_and_races())


def driver_points_in_season(race_results: DataFrame, race_year: int) -> DataFrame:
    """Total points and distinct race names for each driver in one season."""
    return season_rows(race_results, race_year).groupBy("driver_name").agg(*points_and_races())


def driver_points_by_season(race_results: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Total points and distinct race names for each season and driver over the given seasons."""
    return (
        race_results.filter(F.col("race_year").isin(list(seasons)))
        .groupBy("race_year", "driver_name")
        .agg(*points_and_races())
    )


def driver_season_rank(race_results: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """driver_points_by_season with each row's rank by total points within its season."""
    return rank_desc(
        driver_points_by_season(race_results, seasons), "total_points", ["race_year"], "rank"
    )


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Total points and wins per season, driver, nationality and team. Not ranked or sorted."""
    return race_results.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        *standings_measures()
    )


def driver_standings_ranked(race_results: DataFrame) -> DataFrame:
    """driver_standings with each row's place by total points within its season."""
    return rank_desc(driver_standings(race_results), "total_points", ["race_year"], "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Team standings: total points and wins per season and team name, ranked within the season.

    Teams are grouped by name, like drivers: teams of different eras sharing a
    name merge within a season.
    """
    teams = race_results.groupBy("race_year", "team").agg(*standings_measures())
    return rank_desc(teams, "total_points", ["race_year"], "rank")


# -- calculated_race_results reports -----------------------------------------------------


def _by_average(df: DataFrame, *tie_breakers: str) -> DataFrame:
    return df.orderBy(F.col("average_points").desc_nulls_last(), *tie_breakers)


def dominant_drivers(
    calculated: DataFrame, first_year: int = 2001, last_year: int = 2010, min_races: int = 50
) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes in the seasons, by average score.

    A reversed range gives no rows.
    """
    rows = calculated.filter(F.col("race_year").between(first_year, last_year))
    return _by_average(dominance(rows, ["driver_name"], min_races), "driver_name")


def dominant_teams(
    calculated: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 100
) -> DataFrame:
    """Teams with at least ``min_races`` top-ten finishes in the seasons, by average score."""
    rows = calculated.filter(F.col("race_year").between(first_year, last_year))
    return _by_average(dominance(rows, ["team_name"], min_races), "team_name")


def dominant_drivers_ranked(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    """Career dominance of drivers with at least ``min_races`` top-ten finishes, ranked.

    driver_rank = 1 + drivers with a larger average; ties share a rank.
    """
    careers = dominance(calculated, ["driver_name"], min_races)
    return _by_average(rank_desc(careers, "average_points", rank_col="driver_rank"), "driver_name")


def dominant_driver_seasons_ranked(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    """Driver seasons with at least ``min_races`` top-ten finishes, ranked across all seasons.

    The season is grouped on but not output, so a driver appears once per kept season.
    """
    seasons = dominance(calculated, ["race_year", "driver_name"], min_races)
    ranked = rank_desc(seasons, "average_points", rank_col="driver_rank")
    return _by_average(
        ranked.select("driver_name", "total_races", "total_points", "average_points", "driver_rank"),
        "driver_name",
        "total_races",
    )


def top_dominant_drivers(calculated: DataFrame, min_races: int = 50, k: int = 10) -> DataFrame:
    """The career ranking's rows with driver_rank <= k; ties at the boundary are all kept."""
    careers = dominance(calculated, ["driver_name"], min_races)
    return _by_average(
        top_k_by_rank(careers, "average_points", k, rank_col="driver_rank"), "driver_name"
    )


def _by_season(calculated: DataFrame) -> DataFrame:
    """Dominance by season and driver, stored: both the ranking and the output are made from it."""
    ensure_checkpoint_dir(calculated.sparkSession)
    return dominance(calculated, ["race_year", "driver_name"]).checkpoint()


def _seasons_of_best(seasons: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """The seasons of drivers whose row in ``ranked`` has an average among the top ``k``, ties kept.

    There is no minimum per season. A NULL name matches nobody.
    """
    names = within_top_k(ranked, "average_points", k).select("driver_name")
    return _by_average(seasons.join(names, "driver_name", "left_semi").select(*seasons.columns), "race_year", "driver_name")


def top_drivers_by_season(calculated: DataFrame, min_races: int = 50, k: int = 10) -> DataFrame:
    """Season-by-season dominance of the career top-k drivers, for charting."""
    seasons = _by_season(calculated)
    races, points = F.sum("total_races"), F.sum("total_points")
    careers = seasons.groupBy("driver_name").agg(races.alias("total_races"), (points / races).alias("average_points"))
    return _seasons_of_best(seasons, careers.where(F.col("total_races") >= min_races), k)


def top_drivers_by_season_literal(
    calculated: DataFrame, min_races: int = 50, k: int = 10
) -> DataFrame:
    """Season-by-season dominance of drivers whose best seasons rank in the top k across seasons."""
    seasons = _by_season(calculated)
    return _seasons_of_best(seasons, seasons.where(F.col("total_races") >= min_races), k)
