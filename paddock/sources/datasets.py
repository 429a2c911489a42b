"""The eight raw datasets, each described once.

A description holds everything both the ingestion job and the raw-layer table
need: the declared raw schema (raw column names and order of the source feed),
the file format and reader options, and how each processed column is made from
the raw columns. Ids are 64-bit; other whole numbers are 32-bit.

Processed columns are listed in output order. A plain string copies (and
renames) a raw column; a callable builds a derived column. Every processed
dataset also gains ``ingestion_date`` and ``data_source`` (see
``paddock.functions.audit``). ``partition_by`` gives the folder-per-value
layout; ``cluster_by`` is a row key that splits a value with many rows over
several write tasks. ``key`` tells rows of the race feeds apart that may be delivered again:
rows with the same key are copies. CSV feeds are read as standard CSV: a quote inside a quoted
field is written twice, and a backslash is ordinary text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column

from paddock.functions.columns import full_name, start_timestamp

ColumnSource = str | Callable[[], Column]


@dataclass(frozen=True)
class Dataset:
    """One raw dataset and its processed form."""

    name: str
    raw_schema: str
    raw_format: str
    read_options: dict[str, str] = field(default_factory=dict)
    columns: tuple[tuple[str, ColumnSource], ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    description: str = ""

    @property
    def raw_columns(self) -> list[str]:
        """Raw column names in declared order."""
        return [part.strip().split(" ", 1)[0] for part in _split_ddl(self.raw_schema)]

    @property
    def processed_columns(self) -> list[str]:
        """Processed column names in output order, audit columns included."""
        return [name for name, _ in self.columns] + ["ingestion_date", "data_source"]


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (struct fields stay together)."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    return [p for p in parts if p.strip()]


CIRCUITS = Dataset(
    name="circuits",
    description="One row per track; CSV with a header line.",
    raw_schema=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    raw_format="csv",
    read_options={"header": "true", "escape": '"'},
    columns=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ),
)

RACES = Dataset(
    name="races",
    description="One row per race; CSV with a header line. Stored one folder per season.",
    raw_schema=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    raw_format="csv",
    read_options={"header": "true", "escape": '"'},
    columns=(
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("race_timestamp", lambda: start_timestamp("date", "time")),
    ),
    partition_by=("race_year",),
    cluster_by=("race_id",),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    description="One row per team; JSON Lines.",
    raw_schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    raw_format="json",
    columns=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
)

DRIVERS = Dataset(
    name="drivers",
    description="One row per driver; JSON Lines with the name as a nested object.",
    raw_schema=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    raw_format="json",
    columns=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("name", lambda: full_name("name")),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
)

RESULTS = Dataset(
    name="results",
    description="One row per car per race; JSON Lines. Stored one folder per race by default.",
    raw_schema=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    raw_format="json",
    columns=(
        ("result_id", "resultId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ),
    partition_by=("race_id",),
    cluster_by=("result_id",),
    key=("result_id",),
)

PIT_STOPS = Dataset(
    name="pit_stops",
    description="One row per stop; multi-line JSON documents (arrays of objects).",
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    raw_format="json",
    read_options={"multiLine": "true"},
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    key=("race_id", "driver_id", "stop"),
)

LAP_TIMES = Dataset(
    name="lap_times",
    description="One row per car per lap; several headerless CSV files form one table.",
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    ),
    raw_format="csv",
    read_options={"header": "false", "escape": '"'},
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    key=("race_id", "driver_id", "lap"),
)

QUALIFYING = Dataset(
    name="qualifying",
    description="One row per car per qualifying session; several multi-line JSON files.",
    raw_schema=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    raw_format="json",
    read_options={"multiLine": "true"},
    columns=(
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    key=("qualify_id",),
)

# Ingestion order used by the layer refresh.
DATASETS: tuple[Dataset, ...] = (
    CIRCUITS,
    RACES,
    CONSTRUCTORS,
    DRIVERS,
    RESULTS,
    PIT_STOPS,
    LAP_TIMES,
    QUALIFYING,
)


def dataset(name: str) -> Dataset:
    """Look up a description by dataset name."""
    for ds in DATASETS:
        if ds.name == name:
            return ds
    raise KeyError(f"unknown dataset {name!r}")
