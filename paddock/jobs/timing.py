"""Pace jobs over the timing feeds (see ``paddock.jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.source import RawSource
from paddock.plans import timing
from paddock.sources.datasets import LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS


def driver_lap_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: laps completed, best, mean and total lap time (copies removed)."""
    return timing.lap_summary(RawSource(spark, source_dir).processed(LAP_TIMES))


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: number of stops, total and longest stop time (copies removed)."""
    return timing.pit_stop_summary(RawSource(spark, source_dir).processed(PIT_STOPS))


def fastest_laps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each race's fastest lap(s): race, driver, lap and time, ties kept (copies removed)."""
    return timing.fastest_laps(RawSource(spark, source_dir).processed(LAP_TIMES))


def qualifying_vs_finish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each result with its driver's best qualifying position in the race and places gained."""
    src = RawSource(spark, source_dir)
    return timing.qualifying_vs_finish(src.processed(QUALIFYING), src.processed(RESULTS))


def race_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every car's elapsed time and gaps after each lap of each race (copies removed)."""
    return timing.race_trace(RawSource(spark, source_dir).processed(LAP_TIMES))


def stint_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pace and tyre wear of every stint between two pit stops (copies removed)."""
    src = RawSource(spark, source_dir)
    return timing.stint_pace(src.processed(LAP_TIMES), src.processed(PIT_STOPS))


def undercuts(spark: SparkSession, source_dir: str, window_ms: int = 5000) -> DataFrame:
    """Each pit stop with the rivals just ahead who stopped later, and who was in front afterwards."""
    src = RawSource(spark, source_dir)
    return timing.undercuts(src.processed(LAP_TIMES), src.processed(PIT_STOPS), window_ms)
