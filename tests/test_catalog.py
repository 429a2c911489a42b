"""Tables, views and SQL access; layer refreshes over hand-written raw files."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from paddock.plans import catalog, ingest, layers
from paddock.sources.datasets import CIRCUITS, DATASETS
from paddock.sources.readers import read_raw


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def tiny_raw_layer(root: Path) -> dict[str, str]:
    """One or two made-up rows per dataset, in the delivered formats."""
    paths = {
        "circuits": write(root / "circuits/circuits.csv",
                          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                          "1,ring,Ring,Spa,BE,50.4,5.9,401,u\n2,oval,Oval,Indy,US,39.7,-86.2,,u\n"),
        "races": write(root / "races/races.csv",
                       "raceId,year,round,circuitId,name,date,time,url\n"
                       "10,2020,1,1,Grand Prix A,2020-03-01,14:10:00,u\n"
                       "11,2019,1,2,Grand Prix B,2019-03-01,,u\n"),
        "constructors": write(root / "constructors/c.json",
                              json.dumps({"constructorId": 1, "constructorRef": "red", "name": "Red",
                                          "nationality": "X", "url": "u"}) + "\n"),
        "drivers": write(root / "drivers/d.json",
                         json.dumps({"driverId": 1, "driverRef": "ann",
                                     "name": {"forename": "Ann", "surname": "Lee"}, "url": "u"}) + "\n"),
        "results": write(root / "results/r.json", "\n".join(json.dumps(x) for x in [
            {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "grid": 1,
             "position": 1, "positionText": "1", "positionOrder": 1, "points": 25, "laps": 50,
             "statusId": "1"},
            {"resultId": 2, "raceId": 11, "driverId": 1, "constructorId": 1, "grid": 2,
             "position": 3, "positionText": "3", "positionOrder": 3, "points": 15, "laps": 50,
             "statusId": "1"},
        ]) + "\n"),
        "pit_stops": write(root / "pit_stops/p.json", json.dumps([
            {"raceId": 10, "driverId": 1, "stop": "1", "lap": 5, "time": "14:20:00",
             "duration": "22.1", "milliseconds": 22100}], indent=2)),
        "lap_times": write(root / "lap_times/lap_times_split1.csv", "10,1,1,1,1:31.000,91000\n"
                           "10,1,1,1,1:31.000,91000\n"),
        "qualifying": write(root / "qualifying/q.json", json.dumps([
            {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 7,
             "position": 1, "q1": "1:27.000"}], indent=2)),
    }
    return {name: str(Path(p).parent) for name, p in paths.items()}


def test_raw_tables_read_like_the_reader_and_survive_a_rerun(spark, tmp_path):
    raw = tiny_raw_layer(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    db = "t_raw_layer"
    counts = catalog.register_raw_layer(spark, raw, db, f"{lake}/{db}.db")
    first = {r.table_name: r.row_count for r in counts.collect()}
    assert first["lap_times"] == 2 and first["circuits"] == 2 and len(first) == 8
    for ds in DATASETS:
        via_table = spark.table(f"{db}.{ds.name}")
        via_reader = read_raw(spark, ds, raw[ds.name])
        assert via_table.schema == via_reader.schema
        assert via_table.exceptAll(via_reader).count() == 0
        assert via_reader.exceptAll(via_table).count() == 0
    again = {r.table_name: r.row_count for r in catalog.register_raw_layer(spark, raw, db).collect()}
    assert again == first
    catalog.drop_table_if_exists(spark, f"{db}.circuits")
    assert Path(raw["circuits"], "circuits.csv").exists()


def test_full_refresh_builds_every_layer_and_reruns_cleanly(spark, tmp_path):
    raw = tiny_raw_layer(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, layers.refresh_all_layers(spark, raw, lake).collect()))
    assert len(first) == 18
    counts = {(d, t): n for d, t, n in first}
    assert counts[("f1_processed", "results")] == 2
    assert counts[("f1_presentation", "race_results")] == 2
    assert counts[("f1_presentation", "calculated_race_results")] == 2
    again = sorted(map(tuple, layers.refresh_all_layers(spark, raw, lake).collect()))
    assert again == first
    stamps = {
        r[0]
        for ds in DATASETS
        for r in spark.table(f"f1_processed.{ds.name}").select("ingestion_date").distinct().collect()
    }
    assert len(stamps) == 1
    listed = layers.list_layer_tables(spark).collect()
    assert len(listed) == 18 and not any(r.is_temporary for r in listed)


def test_views_and_parameters(spark):
    df = spark.createDataFrame([(2019, "O'Neil"), (2020, "Bo")], "race_year int, driver_name string")
    catalog.temp_view(df, "v_people")
    # A parameter holding a quote is bound as a value, never pasted into the text.
    out = catalog.sql_parameterized(
        spark, "SELECT race_year FROM v_people WHERE driver_name = :name", name="O'Neil"
    )
    assert [r.race_year for r in out.collect()] == [2019]
    qualified = catalog.global_temp_view(df, "gv_people")
    other = spark.newSession()
    assert other.table(qualified).count() == 2
    with pytest.raises(AnalysisException):
        other.table("gv_people").collect()
    with pytest.raises(AnalysisException):
        other.table("v_people").collect()
    names = {r.tableName for r in spark.sql("SHOW TABLES IN global_temp").collect()}
    assert "gv_people" in names
    view = catalog.temp_view_from_sql(spark, "v_recent", "SELECT * FROM v_people WHERE race_year > 2019")
    assert view.count() == 1


def test_listing_leaves_out_session_views(spark, tmp_path):
    catalog.create_database(spark, "t_listing", str(tmp_path / "t_listing.db"))
    df = spark.createDataFrame([(1,)], "x int")
    catalog.create_table_as_select(spark, "t_listing.things", df, path=str(tmp_path / "things"))
    catalog.temp_view(df, "v_things")
    listed = [(r.database, r.table_name) for r in catalog.show_tables(spark, "t_listing").collect()]
    assert listed == [("t_listing", "things")]


def test_table_as_select_replaces_contents(spark, tmp_path):
    catalog.create_database(spark, "t_ctas", str(tmp_path / "t_ctas.db"))
    path = str(tmp_path / "ctas")
    catalog.create_table_as_select(spark, "t_ctas.numbers", spark.range(5), path=path)
    catalog.drop_table_if_exists(spark, "t_ctas.numbers")  # as if a new process
    assert catalog.create_table_as_select(spark, "t_ctas.numbers", spark.range(3), path=path).count() == 3
    managed = catalog.create_table_as_select(spark, "t_ctas.managed", spark.range(4))
    assert managed.count() == 4
    assert catalog.create_table_as_select(spark, "t_ctas.managed", spark.range(2)).count() == 2
    before = spark.catalog.currentDatabase()
    try:
        catalog.use_database(spark, "t_ctas")
        assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 3
    finally:
        catalog.use_database(spark, before)


def test_circuits_table_options_come_from_the_description(spark, tmp_path):
    raw = write(tmp_path / "c/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                "5,x,X,Y,Z,1.0,2.0,3,u\n")
    table = catalog.external_table(spark, "default.t_circuits_raw", CIRCUITS, str(Path(raw).parent))
    assert table.first().circuitId == 5


REFRESH_IN_NEW_PROCESS = """
import json, sys
from pyspark.sql import SparkSession
from paddock.plans import layers
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
raw, lake = json.loads(sys.argv[1]), sys.argv[2]
rows = sorted(map(tuple, layers.refresh_all_layers(spark, raw, lake).collect()))
print("COUNTS=" + json.dumps(rows))
"""


def test_refresh_reruns_from_a_new_process(tmp_path):
    import json
    import os
    import subprocess
    import sys

    raw = tiny_raw_layer(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    repo = str(Path(__file__).resolve().parents[1])
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    outputs = []
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", REFRESH_IN_NEW_PROCESS, json.dumps(raw), lake],
            capture_output=True, text=True, env=env, timeout=600, check=True,
        )
        line = [x for x in done.stdout.splitlines() if x.startswith("COUNTS=")][0]
        outputs.append(json.loads(line[len("COUNTS="):]))
    assert outputs[0] == outputs[1]
    assert len(outputs[0]) == 18


def test_presentation_refresh_reads_stored_processed_data_when_tables_are_unknown(spark, tmp_path):
    raw = tiny_raw_layer(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    layers.refresh_processed_layer(spark, raw, lake)
    for ds in DATASETS:
        catalog.drop_table_if_exists(spark, f"f1_processed.{ds.name}")  # as in a new process
    counts = {r.table_name: r.row_count for r in layers.refresh_presentation_layer(spark, lake).collect()}
    assert counts == {"race_results": 2, "calculated_race_results": 2}


def test_each_lake_of_a_session_gets_its_own_rows(spark, tmp_path):
    large, small = tiny_raw_layer(tmp_path / "a"), tiny_raw_layer(tmp_path / "b")
    results = Path(small["results"], "r.json")
    results.write_text(results.read_text(encoding="utf-8").splitlines()[0], encoding="utf-8")
    lakes = {str(tmp_path / "lake-a"): 2, str(tmp_path / "lake-b"): 1}
    for lake, raw in zip(lakes, (large, small), strict=True):
        layers.refresh_processed_layer(spark, raw, lake)
    for lake, rows in lakes.items():  # the tables now lie over the second lake
        counts = {r.row_count for r in layers.refresh_presentation_layer(spark, lake).collect()}
        assert counts == {rows}


def test_tables_stay_readable_after_every_ingestion(spark, tmp_path):
    raw, lake = tiny_raw_layer(tmp_path / "raw"), str(tmp_path / "lake")
    counts = layers.refresh_all_layers(spark, raw, lake).collect()
    for ds in DATASETS:
        ingest.ingest(spark, ds, raw[ds.name], layers.processed_path(lake, ds.name))
    for database, table, rows in counts:
        assert spark.table(f"{database}.{table}").count() == rows
