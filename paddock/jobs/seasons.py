"""Season and data-quality jobs over all tables (see ``paddock.jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.source import RawSource
from paddock.plans import careers, forecast, references, seasons, strength
from paddock.sources.datasets import DATASETS, DRIVERS, QUALIFYING, RACES, RESULTS


def championship_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's points, place and gap to the leader after each round of each season."""
    src = RawSource(spark, source_dir)
    return seasons.championship_progression(src.processed(RESULTS), src.processed(RACES), src.processed(DRIVERS))


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pair of teammates in each season: who finished, started and scored better."""
    src = RawSource(spark, source_dir)
    return seasons.teammate_head_to_head(src.processed(RESULTS), src.processed(RACES))


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuit, race, driver and team ids that rows refer to but no table holds."""
    src = RawSource(spark, source_dir)
    return references.broken_references({ds.name: src.processed(ds) for ds in DATASETS})


def driver_strength(spark: SparkSession, source_dir: str, penalty: float = 10) -> DataFrame:
    """Each driver's rating with the car's share taken out."""
    src = RawSource(spark, source_dir)
    return strength.driver_strength(src.processed(RESULTS), src.processed(RACES), src.processed(DRIVERS), penalty)


def podium_forecast(spark: SparkSession, source_dir: str, first_season: int = 2020) -> DataFrame:
    """Each result's chance of a podium as known before its race, learned from earlier seasons."""
    src = RawSource(spark, source_dir)
    return forecast.podium_forecast(src.processed(RESULTS), src.processed(RACES), src.processed(QUALIFYING), first_season)


def standings_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and wins by season, team and driver, with subtotals at every level."""
    return seasons.standings_rollup(RawSource(spark, source_dir).race_results())


def scoring_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's longest unbroken run of races with points."""
    src = RawSource(spark, source_dir)
    return careers.scoring_streaks(src.processed(RESULTS), src.processed(RACES), src.processed(DRIVERS))


def teammate_distance(spark: SparkSession, source_dir: str, from_driver_id: int = 1) -> DataFrame:
    """The fewest teammate links from one driver to every other."""
    src = RawSource(spark, source_dir)
    return careers.teammate_distance(
        src.processed(RESULTS), src.processed(RACES), src.processed(DRIVERS), from_driver_id
    )
