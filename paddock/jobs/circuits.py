"""Circuit and race jobs over a folder of raw tables (see ``paddock.jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.source import RawSource
from paddock.operators.measures import profile_numeric
from paddock.plans import circuit_races as cr
from paddock.plans.presentation import races_with_circuits as _races_with_circuits
from paddock.sources.datasets import CIRCUITS, RACES

MAX_CIRCUIT_ID = 70


def _sides(spark: SparkSession, source_dir: str, race_year: int | None = None):
    src = RawSource(spark, source_dir)
    circuits = cr.circuits_below(src.processed(CIRCUITS), MAX_CIRCUIT_ID)
    races = cr.races_for_join(src.processed(RACES), race_year)
    return circuits, races


def circuit_races_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each circuit with id below 70 paired with each race held there."""
    return cr.circuit_races(*_sides(spark, source_dir), "inner")


def circuit_races_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits with id below 70 with their races, keeping circuits that hosted none."""
    return cr.circuit_races(*_sides(spark, source_dir), "left")


def circuit_races_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """All races with their circuit when its id is below 70, keeping every race."""
    return cr.circuit_races(*_sides(spark, source_dir), "right")


def circuit_races_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits with id below 70 and all races, keeping unmatched rows of both sides."""
    return cr.circuit_races(*_sides(spark, source_dir), "full")


def circuits_with_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits with id below 70 that hosted at least one race, each once (left semi join)."""
    return cr.circuit_races(*_sides(spark, source_dir), "left_semi")


def circuits_without_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits with id below 70 that hosted no race (left anti join)."""
    return cr.circuit_races(*_sides(spark, source_dir), "left_anti")


def circuit_races_2019(spark: SparkSession, source_dir: str, race_year: int = 2019) -> DataFrame:
    """Each circuit with id below 70 paired with each race it held in one season."""
    return cr.circuit_races(*_sides(spark, source_dir, race_year), "inner")


def circuit_race_pairs(spark: SparkSession, source_dir: str, race_year: int = 2019) -> DataFrame:
    """Every circuit with id below 70 paired with every race of one season (Cartesian product)."""
    return cr.circuit_race_pairs(*_sides(spark, source_dir, race_year))


def races_with_circuits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each race whose circuit exists, with id, season, name, start time and circuit location."""
    src = RawSource(spark, source_dir)
    return _races_with_circuits(src.processed(RACES), src.processed(CIRCUITS))


def describe_circuits(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of each numeric column of processed circuits."""
    circuits = RawSource(spark, source_dir).processed(CIRCUITS)
    return profile_numeric(circuits, ["circuit_id", "latitude", "longitude", "altitude"])
