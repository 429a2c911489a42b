"""Presentation tables and reports on small hand-built processed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans import presentation as pres
from paddock.plans import reports as rep

CIRCUITS = "circuit_id bigint, name string, location string, country string"
RACES = "race_id bigint, race_year int, round int, circuit_id bigint, name string, race_timestamp timestamp"
DRIVERS = "driver_id bigint, name string, number int, nationality string"
TEAMS = "constructor_id bigint, name string"
RESULTS = (
    "race_id bigint, driver_id bigint, constructor_id bigint, grid int, fastest_lap int, "
    "time string, points float, position int"
)


@pytest.fixture
def tables(spark):
    # Made-up circuits, races, drivers, teams and results for the test.
    circuits = spark.createDataFrame(
        [(1, "Ring", "Spa", "BE"), (2, "Oval", "Indy", "US"), (3, "Unused", "Nowhere", "XX")], CIRCUITS
    )
    races = spark.createDataFrame(
        [
            (10, 2020, 1, 1, "Grand Prix A", dt.datetime(2020, 3, 1, 14)),
            (11, 2020, 2, 1, "Grand Prix A", dt.datetime(2020, 4, 1, 14)),  # same name, same season
            (12, 2020, 3, 99, "Lost Grand Prix", None),  # circuit does not exist
            (13, 2019, 1, 2, "Grand Prix B", None),
        ],
        RACES,
    )
    drivers = spark.createDataFrame(
        [
            (1, "Ann Lee", 7, "X"),
            (2, "Ann Lee", 8, "X"),  # a namesake of driver 1
            (3, "Bo Park", 9, "Y"),
            (4, None, 5, "Z"),  # NULL name
        ],
        DRIVERS,
    )
    teams = spark.createDataFrame([(1, "Red"), (2, "Blue")], TEAMS)
    results = spark.createDataFrame(
        [
            (10, 1, 1, 1, 5, "1:30:00.000", 25.0, 1),
            (10, 2, 1, 2, 6, "+1.000", 18.0, 10),
            (10, 3, 2, 3, 7, None, 0.0, 11),
            (10, 4, 2, 4, 8, None, 0.0, None),
            (11, 3, 1, 1, 1, "1:31:00.000", 25.0, 1),
            (11, 3, 2, 2, 2, "+2.000", 0.5, 2),  # Bo Park drives for a second team
            (12, 1, 1, 1, 1, "1:29:00.000", 25.0, 1),  # race without a circuit
            (13, 9, 1, 1, 1, "1:29:00.000", 25.0, 1),  # driver 9 does not exist
        ],
        RESULTS,
    )
    return results, races, circuits, drivers, teams


def test_race_results_keeps_only_fully_matched_results(tables):
    results, races, circuits, drivers, teams = tables
    rr = pres.race_results(results, races, circuits, drivers, teams)
    assert list(rr.columns) == list(pres.RACE_RESULTS_COLUMNS)
    rows = rr.collect()
    assert len(rows) == 6  # race 12 has no circuit, driver 9 does not exist
    assert {r.race_name for r in rows} == {"Grand Prix A"}
    assert len({r.created_date for r in rows}) == 1


def test_calculated_points_keep_top_ten_only(tables):
    results, races, circuits, drivers, teams = tables
    calc = pres.calculated_race_results(results, drivers, teams, races)
    got = sorted((r.race_year, r.driver_name, r.position, r.calculated_points) for r in calc.collect()
                 if r.race_year == 2020 and r.position in (1, 10))
    assert (2020, "Ann Lee", 1, 10) in got and (2020, "Ann Lee", 10, 1) in got
    assert calc.filter(F.col("position") > 10).count() == 0
    assert calc.filter(F.col("position").isNull()).count() == 0
    # The race without a circuit still counts here; the unknown driver does not.
    assert calc.count() == 5


def test_standings_count_wins_and_split_teams(tables):
    results, races, circuits, drivers, teams = tables
    rr = pres.race_results(results, races, circuits, drivers, teams)
    standings = {
        (r.driver_name, r.team): (r.total_points, r.wins) for r in rep.driver_standings(rr).collect()
    }
    assert standings[("Ann Lee", "Red")] == (43.0, 1)  # namesakes merge
    assert standings[("Bo Park", "Red")] == (25.0, 1)
    assert standings[("Bo Park", "Blue")] == (0.5, 0)  # second team, no win
    assert standings[(None, "Blue")] == (0.0, 0)
    total = rr.agg(F.sum("points")).first()[0]
    assert sum(p for p, _ in standings.values()) == total


def test_standings_ranked_within_season(tables):
    results, races, circuits, drivers, teams = tables
    rr = pres.race_results(results, races, circuits, drivers, teams)
    ranks = {(r.driver_name, r.team): r.rank for r in rep.driver_standings_ranked(rr).collect()}
    assert ranks[("Ann Lee", "Red")] == 1
    assert ranks[("Bo Park", "Red")] == 2
    assert ranks[("Bo Park", "Blue")] == 3
    assert ranks[(None, "Blue")] == 4


def test_season_totals_count_race_names_once(tables):
    results, races, circuits, drivers, teams = tables
    rr = pres.race_results(results, races, circuits, drivers, teams)
    row = rep.season_totals(rr, 2020).first()
    assert (row.number_of_races, row.total_points) == (1, 68.5)
    empty = rep.season_totals(rr, 1900).first()
    assert (empty.number_of_races, empty.total_points) == (0, None)
    one = rep.driver_season_totals(rr, 2020, "Nobody").first()
    assert (one.total_points, one.number_of_races) == (None, 0)


def test_classification_sorted_by_points(tables):
    results, races, circuits, drivers, teams = tables
    rr = pres.race_results(results, races, circuits, drivers, teams)
    points = [r.points for r in rep.race_classification(rr, 2020, "Grand Prix A").collect()]
    assert points == sorted(points, reverse=True) and len(points) == 6
    assert rep.race_classification(rr, 2020, "grand prix a").count() == 0


def calculated_rows(spark, rows):
    return spark.createDataFrame(
        rows, "race_year int, team_name string, driver_name string, position int, "
        "points float, calculated_points int"
    )


def test_dominance_threshold_and_season_range(spark):
    rows = []
    for year in (2000, 2001, 2010, 2011):
        rows += [(year, "T", "Forty-nine", 1, 25.0, 10)] * 5
    rows += [(2005, "T", "Forty-nine", 2, 18.0, 9)] * 39
    rows += [(2005, "T", "Fifty", 3, 15.0, 8)] * 50
    calc = calculated_rows(spark, rows)
    got = {r.driver_name: r for r in rep.dominant_drivers(calc, 2001, 2010, 50).collect()}
    assert set(got) == {"Fifty"}  # 49 in range for the other: 5 + 5 + 39
    assert got["Fifty"].total_points == 400 and got["Fifty"].average_points == 8.0
    reversed_range = rep.dominant_teams(calc, 2011, 2010, 1)
    assert reversed_range.count() == 0
    assert reversed_range.columns == ["team_name", "total_races", "total_points", "average_points"]


def test_rank_ties_and_top_k(spark):
    rows = []
    for i in range(12):
        score = 10 - i if i < 10 else 1  # d10 and d11 tie with d9 at score 1
        rows += [(2001, "T", f"d{i:02d}", 11 - score, 1.0, score)] * 50
    calc = calculated_rows(spark, rows)
    ranked = {r.driver_name: r.driver_rank for r in rep.dominant_drivers_ranked(calc).collect()}
    assert ranked["d00"] == 1 and ranked["d09"] == ranked["d10"] == ranked["d11"] == 10
    top = rep.top_dominant_drivers(calc, 50, 10).collect()
    assert len(top) == 12
    seasons = rep.top_drivers_by_season(calc, 50, 10)
    assert seasons.count() == 12
    literal = rep.top_drivers_by_season_literal(calc, 50, 10)
    assert literal.count() == 12


def test_literal_view_is_empty_when_no_season_reaches_the_minimum(spark):
    calc = calculated_rows(spark, [(2001, "T", "a", 1, 1.0, 10)] * 49)
    assert rep.dominant_driver_seasons_ranked(calc, 50).count() == 0
    assert rep.top_drivers_by_season_literal(calc, 50, 10).count() == 0
    assert rep.dominant_driver_seasons_ranked(calc, 8).count() == 1


def test_timing_summaries_count_repeated_rows_once(spark):
    from paddock.plans import timing

    # Lap 2 of driver 1 arrives twice, as an exact copy.
    laps = spark.createDataFrame(
        [(1, 1, 1, 91000), (1, 1, 2, 90000), (1, 1, 2, 90000), (1, 2, 1, 95000)],
        "race_id bigint, driver_id bigint, lap int, milliseconds int",
    )
    got = {(r.race_id, r.driver_id): r for r in timing.lap_summary(laps).collect()}
    assert (got[(1, 1)].laps, got[(1, 1)].best_lap_ms, got[(1, 1)].total_ms) == (2, 90000, 181000)
    assert got[(1, 1)].mean_lap_ms == 90500.0
    stops = spark.createDataFrame(
        [(1, 1, "1", 22000), (1, 1, "1", 22000), (1, 1, "2", 65432)],
        "race_id bigint, driver_id bigint, stop string, milliseconds int",
    )
    row = timing.pit_stop_summary(stops).first()
    assert (row.stops, row.total_stop_ms, row.longest_stop_ms) == (2, 87432, 65432)


def test_fastest_laps_keep_ties_and_count_copies_once(spark):
    from paddock.plans import timing

    laps = spark.createDataFrame(
        [(1, 1, 5, 80000), (1, 1, 5, 80000), (1, 2, 7, 80000), (1, 3, 2, 81000), (2, 1, 1, 90000)],
        "race_id bigint, driver_id bigint, lap int, milliseconds int",
    )
    got = sorted(map(tuple, timing.fastest_laps(laps).collect()))
    assert got == [(1, 1, 5, 80000), (1, 2, 7, 80000), (2, 1, 1, 90000)]


def test_qualifying_vs_finish_uses_the_best_qualifying_row(spark):
    from paddock.plans import timing

    # Made-up qualifying rows: driver 1 appears twice in race 1 (a copy and a second session).
    qualifying = spark.createDataFrame(
        [(1, 1, 4), (1, 1, 4), (1, 1, 6), (1, 2, 1), (2, 9, 3)],
        "race_id bigint, driver_id bigint, position int",
    )
    results = spark.createDataFrame(
        [(10, 1, 1, 5, 1), (11, 1, 2, 1, None), (12, 1, 3, 2, 2)],
        "result_id bigint, race_id bigint, driver_id bigint, grid int, position int",
    )
    got = sorted(map(tuple, timing.qualifying_vs_finish(qualifying, results).collect()))
    assert got == [(10, 1, 1, 4, 5, 1, 3), (11, 1, 2, 1, 1, None, None), (12, 1, 3, None, 2, 2, None)]


def test_dominance_rows_come_by_average_then_name(spark):
    # Made-up drivers for the test; b and c tie on the average.
    rows = [(2005, "T", "c", 2, 1.0, 9)] * 2 + [(2005, "T", "b", 2, 1.0, 9)] * 2
    rows += [(2005, "T", "a", 5, 1.0, 6)] * 2 + [(2005, "T", "d", 1, 1.0, 10)] * 2
    calc = calculated_rows(spark, rows)
    got = [(r.driver_name, r.average_points) for r in rep.dominant_drivers(calc, 2001, 2010, 1).collect()]
    assert got == [("d", 10.0), ("b", 9.0), ("c", 9.0), ("a", 6.0)]


def test_numeric_profile_by_hand(spark):
    from paddock.operators.measures import profile_numeric

    df = spark.createDataFrame(
        [(1, 2.0, None, 5), (2, 4.0, None, None), (3, None, None, None)],
        "circuit_id bigint, latitude double, longitude double, altitude int",
    )
    got = {r.statistic: r for r in profile_numeric(df, ["circuit_id", "latitude", "longitude", "altitude"]).collect()}
    assert [got[s].circuit_id for s in ("count", "mean", "stddev", "min", "max")] == [3.0, 2.0, 1.0, 1.0, 3.0]
    assert (got["count"].latitude, got["mean"].latitude, got["max"].latitude) == (2.0, 3.0, 4.0)
    assert (got["count"].longitude, got["mean"].longitude, got["stddev"].longitude) == (0.0, None, None)
    assert (got["count"].altitude, got["stddev"].altitude, got["min"].altitude) == (1.0, None, 5.0)


@pytest.mark.parametrize("report", [rep.top_drivers_by_season, rep.top_drivers_by_season_literal])
def test_season_by_season_reports_read_the_results_once(spark, counted, report):
    # Made-up top-ten finishes: Ann is best over her career, Bo in a single season.
    rows = [(2000, "Ann", 9)] * 3 + [(2001, "Ann", 7)] * 3 + [(2000, "Bo", 10)] * 3 + [(2001, "Bo", 1)] * 3 + [(2001, None, 10)]
    points, seen = counted("calculated_points")
    table = spark.createDataFrame(rows, "race_year int, driver_name string, calculated_points int").withColumn("calculated_points", points)
    found = report(table, min_races=3, k=1).collect()
    assert seen.value == len(rows)
    name, points = ("Ann", [(2000, 27), (2001, 21)]) if report is rep.top_drivers_by_season else ("Bo", [(2000, 30), (2001, 3)])
    assert [(r.driver_name, r.race_year, r.total_points) for r in found] == [(name, *row) for row in points]
