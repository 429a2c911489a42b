"""Report jobs over a folder of raw tables (see ``paddock.jobs``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.source import RawSource
from paddock.plans import reports
from paddock.plans.catalog import temp_view


# -- from race_results -------------------------------------------------------------------


def race_classification(
    spark: SparkSession, source_dir: str, race_year: int = 2020, race_name: str = "Marovia Grand Prix"
) -> DataFrame:
    """The race_results rows of one named race in one season, highest points first."""
    return reports.race_classification(RawSource(spark, source_dir).race_results(), race_year, race_name)


def season_totals(spark: SparkSession, source_dir: str, race_year: int = 2020) -> DataFrame:
    """Distinct race names and total points in one season."""
    return reports.season_totals(RawSource(spark, source_dir).race_results(), race_year)


def driver_season_totals(
    spark: SparkSession,
    source_dir: str,
    race_year: int = 2020,
    driver_name: str = "Teodor Valcourt-Ismay",
) -> DataFrame:
    """One driver's total points and distinct race names in one season (always one row)."""
    rr = RawSource(spark, source_dir).race_results()
    return reports.driver_season_totals(rr, race_year, driver_name)


def driver_points_in_season(spark: SparkSession, source_dir: str, race_year: int = 2020) -> DataFrame:
    """Total points and distinct race names for each driver in one season."""
    return reports.driver_points_in_season(RawSource(spark, source_dir).race_results(), race_year)


def driver_points_two_seasons(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Total points and distinct race names for each season and driver over the given seasons."""
    return reports.driver_points_by_season(RawSource(spark, source_dir).race_results(), seasons)


def driver_season_rank(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Each driver's points in the given seasons, ranked by total points within the season."""
    return reports.driver_season_rank(RawSource(spark, source_dir).race_results(), seasons)


def driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings: total points and wins per season, driver, nationality and team."""
    return reports.driver_standings(RawSource(spark, source_dir).race_results())


def driver_standings_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings with each row's place within its season."""
    return reports.driver_standings_ranked(RawSource(spark, source_dir).race_results())


def constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings: total points, wins and place per season and team."""
    return reports.constructor_standings(RawSource(spark, source_dir).race_results())


# -- from calculated_race_results -------------------------------------------------------


def dominant_drivers(
    spark: SparkSession,
    source_dir: str,
    first_year: int = 2001,
    last_year: int = 2010,
    min_races: int = 50,
) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes in the seasons, highest average first."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.dominant_drivers(calc, first_year, last_year, min_races)


def dominant_teams(
    spark: SparkSession,
    source_dir: str,
    first_year: int = 2011,
    last_year: int = 2020,
    min_races: int = 100,
) -> DataFrame:
    """Teams with at least ``min_races`` top-ten finishes in the seasons, highest average first."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.dominant_teams(calc, first_year, last_year, min_races)


def dominant_drivers_ranked(spark: SparkSession, source_dir: str, min_races: int = 50) -> DataFrame:
    """Career dominance ranking; also registered as session view v_dominant_drivers."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return temp_view(reports.dominant_drivers_ranked(calc, min_races), "v_dominant_drivers")


def dominant_driver_seasons_ranked(
    spark: SparkSession, source_dir: str, min_races: int = 50
) -> DataFrame:
    """Driver seasons with at least ``min_races`` top-ten finishes, ranked across all seasons."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.dominant_driver_seasons_ranked(calc, min_races)


def top_ten_dominant_drivers(
    spark: SparkSession, source_dir: str, min_races: int = 50, k: int = 10
) -> DataFrame:
    """The career ranking's rows with driver_rank <= k, ties at the boundary kept."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.top_dominant_drivers(calc, min_races, k)


def top_drivers_by_season(
    spark: SparkSession, source_dir: str, min_races: int = 50, k: int = 10
) -> DataFrame:
    """Season-by-season dominance of the career top-k drivers, for charting."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.top_drivers_by_season(calc, min_races, k)


def top_drivers_by_season_literal(
    spark: SparkSession, source_dir: str, min_races: int = 50, k: int = 10
) -> DataFrame:
    """Season-by-season dominance of drivers with a season ranked in the top k across seasons."""
    calc = RawSource(spark, source_dir).calculated_race_results()
    return reports.top_drivers_by_season_literal(calc, min_races, k)
