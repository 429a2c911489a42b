"""Scoring streaks, teammate links, undercuts and subtotals on small rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.plans.careers import scoring_streaks, teammate_distance
from paddock.plans.seasons import standings_rollup
from paddock.plans.timing import undercuts


def names(spark):
    return spark.createDataFrame([(1, "Ann Ash"), (2, "Bob Bay")], "driver_id long, name string")


def test_streaks_span_seasons_and_take_the_earliest_of_ties(spark):
    races = spark.createDataFrame(
        [(30, 2001, 1), (20, 2001, 2), (10, 2002, 1), (40, 2002, 2), (50, 2002, 3)], "race_id long, race_year int, round int"
    )
    rows = [(30, 1, 0.0), (20, 1, 2.0), (20, 1, 3.0), (10, 1, 1.0), (40, 1, 0.0), (50, 1, 9.0), (99, 1, 9.0)]
    rows += [(30, 2, 1.0), (40, 2, 0.0), (50, 2, 4.0), (30, 3, None), (20, 3, 0.0)]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, points float")
    got = {tuple(r) for r in scoring_streaks(results, races, names(spark)).collect()}
    assert got == {
        (1, "Ann Ash", 2, 6.0, 20, 2001, 10, 2002),
        (2, "Bob Bay", 1, 1.0, 30, 2001, 30, 2001),
        (3, None, 0, 0.0, None, None, None, None),
    }


def test_teammate_distance_matches_a_search_by_hand(spark):
    pick = random.Random(3)
    # A chain of drivers 1 to 8, a crowd that repeats, and two drivers apart from all others.
    rows = [(race, driver, race) for race in range(1, 8) for driver in (race, race + 1)]
    rows += [(pick.randint(20, 40), pick.randint(8, 30), pick.randint(1, 3)) for _ in range(60)] * 2
    rows += [(50, 90, 1), (50, 91, 1), (50, 92, None), (50, 93, None), (999, 1, 1), (999, 90, 1)]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long")
    races = spark.range(1, 100).withColumnRenamed("id", "race_id")
    real = {r for r in rows if r[0] != 999}
    want, latest = {1: 0}, {1}
    while latest:
        teams = {(race, team) for race, driver, team in real if driver in latest and team is not None}
        found = {driver for race, driver, team in real if (race, team) in teams} - set(want)
        want |= {driver: max(want.values()) + 1 for driver in found}
        latest = found
    got = {r.driver_id: r.distance for r in teammate_distance(results, races, names(spark)).collect()}
    assert got == {driver: want.get(driver) for _, driver, _ in real}
    assert max(want.values()) >= 8
    assert got[91] is None
    nobody = teammate_distance(results, races, names(spark), from_driver_id=-1)
    assert nobody.where(F.col("distance").isNotNull()).isEmpty()


def test_undercut_needs_one_stop_each_and_a_rival_in_range(spark):
    # Driver 1 follows 2 by 3 s and stops first; 3 is 9 s ahead, 4 stops on the same lap.
    pace = {1: [103, 100, 110, 98, 98, 98], 2: [100, 100, 100, 112, 100, 100], 3: [94, 100, 100, 112, 100, 100]}
    pace[4] = [102, 100, 112, 100, 100, 100]
    laps = [(7, d, n + 1, s * 1000) for d, times in pace.items() for n, s in enumerate(times)]
    lap_times = spark.createDataFrame(laps + laps[:5], "race_id long, driver_id long, lap int, milliseconds int")
    stops = [(7, 1, 3), (7, 1, 3), (7, 2, 4), (7, 3, 4), (7, 4, 3)]

    def found(rows):
        return {tuple(r) for r in undercuts(lap_times, spark.createDataFrame(rows, "race_id long, driver_id long, lap int")).collect()}

    assert found(stops) == {(7, 1, 3, 2, 4, 3000, -3000, True), (7, 4, 3, 2, 4, 2000, 2000, False)}
    # Whoever stops again by the lap after the rival's stop is not compared.
    assert found([*stops, (7, 1, 5)]) == {(7, 4, 3, 2, 4, 2000, 2000, False)}
    assert found([*stops, (7, 2, 5)]) == set()


def test_driver_without_a_name_is_no_subtotal(spark):
    rows = [(2001, "Team", None, 3.0, 1), (2001, "Team", "Ann", 2.0, None), (2002, "Team", None, 1.0, 2)]
    results = spark.createDataFrame(rows, "race_year int, team string, driver_name string, points float, position int")
    got = {tuple(r) for r in standings_rollup(results).where("race_year = 2001 or level = 'all'").collect()}
    assert got == {
        ("driver", 2001, "Team", None, 3.0, 1, 1),
        ("driver", 2001, "Team", "Ann", 2.0, 0, 1),
        ("team", 2001, "Team", None, 5.0, 1, 2),
        ("season", 2001, None, None, 5.0, 1, 2),
        ("all", None, None, None, 6.0, 1, 3),
    }
