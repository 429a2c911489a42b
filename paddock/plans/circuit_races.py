"""Circuits and the races held there, under each join type.

The left side is the processed circuits with ``circuit_id`` below a bound (70
by default), the right side the processed races. Circuits match races on an
equal ``circuit_id``; a NULL id never matches. Output columns are
circuit_name, location and country from the circuit and race_name and round
from the race (semi and anti joins return the circuit columns only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CIRCUIT_COLUMNS = ("circuit_name", "location", "country")
RACE_COLUMNS = ("race_name", "round")


def circuits_below(circuits: DataFrame, max_circuit_id: int = 70) -> DataFrame:
    """Circuits with circuit_id below the bound, as join input (the filter reaches the scan)."""
    return circuits.filter(F.col("circuit_id") < F.lit(max_circuit_id)).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )


def races_for_join(races: DataFrame, race_year: int | None = None) -> DataFrame:
    """Races as join input; with ``race_year`` only that season's races take part."""
    if race_year is not None:
        races = races.filter(F.col("race_year") == F.lit(race_year))
    return races.select("circuit_id", F.col("name").alias("race_name"), "round")


def circuit_races(circuits: DataFrame, races: DataFrame, how: str) -> DataFrame:
    """Join circuits to races on circuit_id with the given join type.

    ``how`` is one of inner, left, right, full, left_semi, left_anti. Each side is
    projected before the join; the join key is qualified per side so outer joins
    keep both sides' NULLs apart.
    """
    c, r = circuits.alias("c"), races.alias("r")
    joined = c.join(r, F.col("c.circuit_id") == F.col("r.circuit_id"), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined.select(*[F.col(f"c.{x}") for x in CIRCUIT_COLUMNS])
    return joined.select(
        *[F.col(f"c.{x}") for x in CIRCUIT_COLUMNS], *[F.col(f"r.{x}") for x in RACE_COLUMNS]
    )


def circuit_race_pairs(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Every circuit paired with every race given: the Cartesian product is the result.

    The row count is the product of both counts, so callers bound both sides (a
    fixed set of circuits, one season of races). Spark broadcasts the smaller
    side by its measured size and streams the other.
    """
    return circuits.crossJoin(races).select(*CIRCUIT_COLUMNS, *RACE_COLUMNS)
