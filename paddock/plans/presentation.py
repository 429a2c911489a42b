"""Presentation tables built from the processed layer.

Every input is projected to the columns it contributes before joining, so the
shared names (``name``, ``number``, ``nationality``, ``ingestion_date``) never
collide and the scans read only what they need. Joins are plain inner
equi-joins; Spark picks the strategy from measured sizes (adaptive execution
turns a sort-merge join into a broadcast join when one side turns out small,
and splits skewed keys such as a driver who enters every race).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.audit import load_time_column
from paddock.functions.columns import calculated_points

RACE_RESULTS_COLUMNS = (
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "created_date",
)

CALCULATED_RACE_RESULTS_COLUMNS = (
    "race_year",
    "team_name",
    "driver_name",
    "position",
    "points",
    "calculated_points",
)


def races_with_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race whose circuit exists, with its season, name, start time and circuit location.

    Races with a NULL or unknown circuit_id are left out; circuits without races add nothing.
    """
    r = races.select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    return r.join(c, on="circuit_id", how="inner").select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location"
    )


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: datetime | None = None,
) -> DataFrame:
    """Every result with its race, circuit location, driver and team; adds created_date.

    A result is kept when its race has a circuit and its driver and team exist.
    Nothing is merged or deduplicated.
    """
    res = results.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
    )
    drv = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        res.join(races_with_circuits(races, circuits), on="race_id", how="inner")
        .join(drv, on="driver_id", how="inner")
        .join(team, on="constructor_id", how="inner")
    )
    return joined.withColumn("created_date", load_time_column(created)).select(
        *RACE_RESULTS_COLUMNS
    )


def calculated_race_results(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
) -> DataFrame:
    """Top-ten finishes scored 11 - position, with season, team and driver.

    A result counts when its position is not NULL and at most 10 and its driver,
    team and race exist (the race's circuit need not). Namesakes are never merged.
    """
    res = results.filter(F.col("position") <= F.lit(10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points"
    )
    drv = drivers.select("driver_id", F.col("name").alias("driver_name"))
    team = constructors.select("constructor_id", F.col("name").alias("team_name"))
    season = races.select("race_id", "race_year")
    joined = (
        res.join(drv, on="driver_id", how="inner")
        .join(team, on="constructor_id", how="inner")
        .join(season, on="race_id", how="inner")
    )
    return joined.withColumn("calculated_points", calculated_points("position")).select(
        *CALCULATED_RACE_RESULTS_COLUMNS
    )
