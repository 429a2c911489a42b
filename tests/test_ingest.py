"""Ingestion from hand-written raw files: schemas bind as declared and odd rows survive."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from paddock.plans import ingest as ing
from paddock.sources import writers
from paddock.sources.datasets import (
    CIRCUITS,
    DATASETS,
    DRIVERS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
)
from paddock.sources.readers import read_raw

AS_OF = dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


# Made-up circuits for the test; some rows are deliberately malformed.
CIRCUITS_CSV = """circuitRef,circuitId,name,location,country,lat,lng,alt,url
1,ring,Ring Élan,Spa ,Belgium,50.4,5.9,401,http://x/1
,nokey,Keyless,Here,There,1.5,2.5,,http://x/2
3,short,Short Row
4,badnum,Bad Number,Loc,Ctry,not-a-number,7.0,12,http://x/4
"""


def test_circuits_bind_by_position_and_keep_odd_rows(spark, tmp_path):
    raw = write(tmp_path / "raw/circuits.csv", CIRCUITS_CSV)
    out = ing.ingest_circuits(spark, raw, str(tmp_path / "out"), data_source="ergast", as_of=AS_OF)
    rows = {r.circuit_ref: r for r in out.collect()}
    assert out.columns == CIRCUITS.processed_columns
    assert len(rows) == 4
    # The header names circuitRef first, but columns bind by position.
    assert rows["ring"].circuit_id == 1 and rows["ring"].name == "Ring Élan"
    assert rows["ring"].location == "Spa "  # trailing space kept
    assert rows["nokey"].circuit_id is None and rows["nokey"].altitude is None
    assert rows["short"].country is None and rows["short"].latitude is None
    assert rows["badnum"].latitude is None and rows["badnum"].longitude == 7.0
    assert {r.data_source for r in rows.values()} == {"ergast"}
    assert {r.ingestion_date for r in rows.values()} == {AS_OF.replace(tzinfo=None)}


# Made-up races for the test, with deliberately invalid start times.
RACES_CSV = """raceId,year,round,circuitId,name,date,time,url
1,2019,1,10,Grand Prix A,2019-03-17,05:10:00,http://x/1
2,2019,2,10,Grand Prix B,2019-03-31,\\N,http://x/2
3,2019,3,11,Grand Prix C,2019-04-14,TBC,http://x/3
4,2020,1,12,Grand Prix D,2020-07-05,25:00:00,http://x/4
5,2020,2,12,Grand Prix E,,13:10:00,http://x/5
6,2020,3,13,Grand Prix F,2020-08-02,,http://x/6
"""


def test_races_merge_start_time_and_partition_by_season(spark, tmp_path):
    raw = write(tmp_path / "raw/races.csv", RACES_CSV)
    out_path = tmp_path / "out"
    out = ing.ingest_races(spark, raw, str(out_path), as_of=AS_OF)
    ts = {r.race_id: r.race_timestamp for r in out.collect()}
    assert ts[1] == dt.datetime(2019, 3, 17, 5, 10, 0)
    assert ts[2] is None and ts[3] is None and ts[4] is None and ts[5] is None and ts[6] is None
    assert sorted(p.name for p in out_path.iterdir() if p.name.startswith("race_year=")) == [
        "race_year=2019",
        "race_year=2020",
    ]
    assert out.columns == RACES.processed_columns
    assert dict(out.dtypes)["race_year"] == "int"
    assert {r.data_source for r in out.collect()} == {""}


def test_start_time_is_utc_whatever_the_session_zone(spark, tmp_path):
    raw = write(tmp_path / "raw/races.csv", RACES_CSV)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = ing.processed_frame(RACES, read_raw(spark, RACES, raw))
        epoch = frame.filter("race_id = 1").select(F.unix_timestamp("race_timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2019, 3, 17, 5, 10, tzinfo=dt.timezone.utc).timestamp())


def test_rerun_with_fewer_seasons_removes_the_others(spark, tmp_path):
    out_path = tmp_path / "out"
    ing.ingest_races(spark, write(tmp_path / "a/races.csv", RACES_CSV), str(out_path))
    fewer = "\n".join(RACES_CSV.splitlines()[:3]) + "\n"
    out = ing.ingest_races(spark, write(tmp_path / "b/races.csv", fewer), str(out_path))
    assert sorted(p.name for p in out_path.iterdir() if p.name.startswith("race_year=")) == [
        "race_year=2019"
    ]
    assert out.count() == 2


def test_drivers_flatten_the_name_and_keep_nulls(spark, tmp_path):
    # Made-up drivers for the test.
    lines = [
        {"driverId": 1, "driverRef": "a", "number": 44, "code": "AAA",
         "name": {"forename": "Ana", "surname": "de la Cruz "}, "dob": "1990-01-02",
         "nationality": "X", "url": "u"},
        {"driverId": 2, "driverRef": "b", "name": {"forename": "Bo", "surname": None}, "url": "u"},
        {"driverId": 3, "driverRef": "c", "url": "u"},
    ]
    raw = write(tmp_path / "raw/drivers.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    out = ing.ingest_drivers(spark, raw, str(tmp_path / "out"))
    names = {r.driver_id: r.name for r in out.collect()}
    assert names == {1: "Ana de la Cruz ", 2: None, 3: None}
    assert out.columns == DRIVERS.processed_columns
    assert dict(out.dtypes)["dob"] == "date"


def test_results_keep_fractional_points_and_lower_case_laps(spark, tmp_path):
    # Made-up results for the test; "many" is a deliberately invalid lap count.
    lines = [
        {"resultId": 7, "raceId": 3, "driverId": 1, "constructorId": 2, "grid": 1, "position": 1,
         "positionText": "1", "positionOrder": 1, "points": 0.5, "laps": 58, "statusId": "1"},
        {"resultId": 8, "raceId": 3, "driverId": 2, "constructorId": 2, "grid": 0,
         "positionText": "R", "positionOrder": 2, "points": 0, "laps": "many", "statusId": "4"},
        {"resultId": 9, "raceId": 4, "driverId": 9, "constructorId": 9, "grid": 3, "position": 2,
         "positionText": "2", "positionOrder": 2, "points": 18, "laps": 10, "statusId": "1"},
    ]
    raw = write(tmp_path / "raw/results.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    out_path = tmp_path / "out"
    out = ing.ingest_results(spark, raw, str(out_path))
    rows = {r.result_id: r for r in out.collect()}
    assert rows[7].points == 0.5 and rows[7].laps == 58
    assert rows[8].laps is None and rows[8].position is None
    assert "statusId" not in out.columns and out.columns == RESULTS.processed_columns
    assert dict(out.dtypes)["race_id"] == "bigint"
    assert sorted(p.name for p in out_path.iterdir() if p.name.startswith("race_id=")) == [
        "race_id=3",
        "race_id=4",
    ]
    flat = ing.ingest_results(spark, raw, str(tmp_path / "flat"), partitioned=False)
    assert not any(p.name.startswith("race_id=") for p in (tmp_path / "flat").iterdir())
    assert sorted(map(tuple, flat.drop("ingestion_date").collect())) == sorted(
        map(tuple, out.drop("ingestion_date").collect())
    )


def test_read_partition_reads_one_folder_and_unknown_values_give_no_rows(spark, tmp_path):
    raw = write(tmp_path / "raw/races.csv", RACES_CSV)
    out_path = str(tmp_path / "out")
    ing.ingest_races(spark, raw, out_path)
    season = ing.read_partition(spark, RACES, out_path, 2020)
    assert sorted(r.race_id for r in season.collect()) == [4, 5, 6]
    assert season.columns == RACES.processed_columns
    assert ing.read_partition(spark, RACES, out_path, 1899).count() == 0


def test_read_partition_of_null_values(spark, tmp_path):
    rows = RACES_CSV + "7,,4,13,Grand Prix G,2020-09-06,13:10:00,http://x/7\n"
    out_path = str(tmp_path / "out")
    ing.ingest_races(spark, write(tmp_path / "raw/races.csv", rows), out_path)
    nulls = ing.read_partition(spark, RACES, out_path, None).collect()
    assert [(r.race_id, r.race_year) for r in nulls] == [(7, None)]


def test_pit_stops_from_multiline_json_documents(spark, tmp_path):
    # Two pretty-printed JSON arrays in two files; one row is repeated on purpose.
    stop = {"raceId": 1, "driverId": 4, "stop": "1", "lap": 12, "time": "14:10:00",
            "duration": "1:05.432", "milliseconds": 65432}
    write(tmp_path / "raw/pit_stops_1.json", json.dumps([stop, stop], indent=2))
    write(tmp_path / "raw/pit_stops_2.json", json.dumps([dict(stop, stop=2)], indent=2))
    out = ing.ingest_pit_stops(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    rows = out.collect()
    assert len(rows) == 3
    assert {r.stop for r in rows} == {"1", "2"}
    assert {r.duration for r in rows} == {"1:05.432"}
    assert out.columns == PIT_STOPS.processed_columns


def test_lap_times_glob_reads_only_matching_headerless_files(spark, tmp_path):
    for i in range(1, 6):
        write(tmp_path / f"raw/lap_times_split{i}.csv", f"{i},1,1,3,1:31.5{i}0,9151{i}\n")
    write(tmp_path / "raw/other.csv", "99,99,99,99,1:00.000,60000\n")
    out = ing.ingest_lap_times(
        spark, str(tmp_path / "raw/lap_times_split*.csv"), str(tmp_path / "out")
    )
    assert sorted(r.race_id for r in out.collect()) == [1, 2, 3, 4, 5]
    assert out.columns == LAP_TIMES.processed_columns


def test_qualifying_keeps_empty_session_times(spark, tmp_path):
    rows = [
        {"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 5,
         "position": 1, "q1": "", "q2": None},
        {"qualifyId": 2, "raceId": 1, "driverId": 2, "constructorId": 1, "number": 6,
         "position": 2, "q1": "1:27.100", "q2": "1:26.100", "q3": "1:25.100"},
    ]
    write(tmp_path / "raw/qualifying_split_1.json", json.dumps(rows[:1], indent=1))
    write(tmp_path / "raw/qualifying_split_2.json", json.dumps(rows[1:], indent=1))
    out = ing.ingest_qualifying(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    got = {r.qualify_id: r for r in out.collect()}
    assert got[1].q1 == "" and got[1].q2 is None and got[1].q3 is None
    assert got[2].q3 == "1:25.100"
    assert out.columns == QUALIFYING.processed_columns


def test_processed_schemas_match_the_declared_types(spark):
    expected = {
        "circuits": "circuit_id BIGINT,circuit_ref STRING,name STRING,location STRING,"
        "country STRING,latitude DOUBLE,longitude DOUBLE,altitude INT,"
        "ingestion_date TIMESTAMP,data_source STRING",
        "races": "race_id BIGINT,race_year INT,round INT,circuit_id BIGINT,name STRING,"
        "race_timestamp TIMESTAMP,ingestion_date TIMESTAMP,data_source STRING",
        "lap_times": "race_id BIGINT,driver_id BIGINT,lap INT,position INT,time STRING,"
        "milliseconds INT,ingestion_date TIMESTAMP,data_source STRING",
    }
    for ds in DATASETS:
        if ds.name in expected:
            assert ing.processed_schema(spark, ds).replace(" NOT NULL", "") == expected[ds.name]


def test_one_load_time_for_every_row_of_a_run(spark, tmp_path):
    raw = write(tmp_path / "raw/races.csv", RACES_CSV)
    out = ing.ingest_races(spark, raw, str(tmp_path / "out"))
    stamps = {r.ingestion_date for r in out.collect()}
    assert len(stamps) == 1 and None not in stamps
    assert not os.path.exists(tmp_path / "out" / "_temporary")


def test_unparseable_dates_and_numbers_become_null_and_the_row_stays(spark, tmp_path):
    # Made-up rows for the test with deliberately invalid dates and numbers.
    races = write(tmp_path / "r/races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
                  "1,2019,1,10,GP,2019-13-45,10:00:00,u\n2,2019,2,10,GP2,notadate,10:00:00,u\n")
    rows = ing.processed_frame(RACES, read_raw(spark, RACES, races)).collect()
    assert [(r.race_id, r.name, r.race_timestamp) for r in rows] == [(1, "GP", None), (2, "GP2", None)]
    driver = {"driverId": 1, "driverRef": "a", "number": "x7", "dob": "1990-13-45",
              "name": {"forename": "A", "surname": "B"}, "nationality": "N", "url": "u"}
    drivers = write(tmp_path / "d/drivers.json", json.dumps(driver) + "\n")
    row = ing.processed_frame(DRIVERS, read_raw(spark, DRIVERS, drivers)).first()
    assert (row.number, row.dob, row.name, row.nationality) == (None, None, "A B", "N")



def test_standard_csv_quoting_is_read_exactly(spark, tmp_path):
    import csv

    # Made-up circuits for the test, written by Python's standard CSV writer.
    path = tmp_path / "raw" / "circuits.csv"
    path.parent.mkdir(parents=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f)
        out.writerow(["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
        out.writerow([1, "ring", 'Circuit "Le Mans"', "Le Mans, Sarthe", "FR", 47.9, 0.2, 55, "u"])
        out.writerow([2, "back", "C:\\path\\N", " lead", "trail ", 1.0, 2.0, "", "u"])
    rows = {r.circuitId: r for r in read_raw(spark, CIRCUITS, str(path)).collect()}
    assert rows[1].name == 'Circuit "Le Mans"' and rows[1].location == "Le Mans, Sarthe"
    assert rows[2].name == "C:\\path\\N" and rows[2].location == " lead" and rows[2].country == "trail "
    assert rows[2].alt is None


def test_only_a_race_with_many_results_is_split_over_files(spark, tmp_path, monkeypatch, counted):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 50)
    race = F.when(F.col("id") < 200, 1).when(F.col("id") < 220, 2)
    rows = spark.range(240).select(F.col("id").alias("result_id"), race.alias("race_id"))
    result_id, seen = counted("result_id")
    writers.write_parquet(
        rows.select(result_id.alias("result_id"), "race_id"), str(tmp_path / "out"), RESULTS.partition_by, RESULTS.cluster_by
    )
    assert seen.value == 240
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "out").glob("race_id=*")}
    assert files.pop("race_id=1") > 1
    assert files == {"race_id=2": 1, "race_id=__HIVE_DEFAULT_PARTITION__": 1}
    assert spark.read.parquet(str(tmp_path / "out")).exceptAll(rows).count() == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 240
