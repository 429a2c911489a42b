"""The command line refreshes the layers from a delivered layout and runs reports over them."""

from __future__ import annotations

import json
from pathlib import Path

from paddock import cli


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def delivered_layout(root: Path) -> None:
    """Made-up rows for the test, one file per dataset as the feeds deliver them."""
    write(root / "circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,ring,Ring,Spa,BE,50.4,5.9,401,u\n")
    write(root / "races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
          "10,2005,1,1,Grand Prix A,2005-03-01,14:10:00,u\n")
    write(root / "constructors.json", json.dumps(
        {"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "X", "url": "u"}) + "\n")
    write(root / "drivers.json", json.dumps(
        {"driverId": 1, "driverRef": "ann", "name": {"forename": "Ann", "surname": "Lee"}, "url": "u"}) + "\n")
    write(root / "results.json", json.dumps(
        {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "grid": 1, "position": 1,
         "positionText": "1", "positionOrder": 1, "points": 10, "laps": 50, "statusId": "1"}) + "\n")
    write(root / "pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 1, "stop": "1", "lap": 5, "time": "14:20:00",
         "duration": "22.1", "milliseconds": 22100}], indent=2))
    write(root / "lap_times_split1.csv", "10,1,1,1,1:31.000,91000\n")
    write(root / "qualifying" / "qualifying_split_1.json", json.dumps([
        {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 7,
         "position": 1, "q1": "1:27.000"}], indent=2))


def test_refresh_then_report(spark, tmp_path):
    delivered_layout(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    counts = cli.main(["refresh", "--raw-root", str(tmp_path / "raw"), "--lake", lake], spark)
    assert {r.table_name: r.row_count for r in counts.collect() if r.database == "f1_presentation"} == {
        "race_results": 1,
        "calculated_race_results": 1,
    }
    out = cli.main(
        ["report", "dominant_drivers", "--lake", lake, "--param", "min_races=1"], spark
    ).collect()
    assert [(r.driver_name, r.total_races, r.total_points) for r in out] == [("Ann Lee", 1, 10)]
    ranks = cli.main(["report", "driver_season_rank", "--lake", lake, "--param", "seasons=2005"], spark).collect()
    assert [(r.race_year, r.driver_name, r.total_points, r.rank) for r in ranks] == [(2005, "Ann Lee", 10, 1)]
    laps = cli.main(["report", "fastest_laps", "--lake", lake], spark).collect()
    assert [(r.race_id, r.driver_id, r.milliseconds) for r in laps] == [(10, 1, 91000)]


def test_raw_path_overrides():
    paths = cli.raw_paths("/feeds", ["pit_stops=/other/pit_stops"])
    assert paths["pit_stops"] == "/other/pit_stops"
    assert paths["lap_times"] == "/feeds/lap_times_split*.csv"


def test_refresh_with_flat_results(spark, tmp_path):
    delivered_layout(tmp_path / "raw")
    lake = tmp_path / "lake"
    cli.main(["refresh", "--raw-root", str(tmp_path / "raw"), "--lake", str(lake), "--flat-results"], spark)
    assert not any(p.name.startswith("race_id=") for p in (lake / "processed" / "results").iterdir())
    assert spark.table("f1_processed.results").count() == 1


def test_load_new_adds_each_delivery_once(spark, tmp_path):
    delivered_layout(tmp_path / "raw")
    for feed in ("results", "pit_stops"):
        (tmp_path / "raw" / feed).mkdir()
        (tmp_path / "raw" / f"{feed}.json").rename(tmp_path / "raw" / feed / "1.json")
    (tmp_path / "raw" / "lap_times").mkdir()
    (tmp_path / "raw" / "lap_times_split1.csv").rename(tmp_path / "raw" / "lap_times" / "1.csv")
    arguments = ["load-new", "--deliveries", str(tmp_path / "raw"), "--store", str(tmp_path / "store")]
    for _ in range(2):
        rows = cli.main(arguments, spark).collect()
        assert sorted(map(tuple, rows)) == [(feed, 10, 1) for feed in ("lap_times", "pit_stops", "qualifying", "results")]
