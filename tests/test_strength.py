"""Driver ratings against an exact solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.plans.strength import driver_strength


def exact(results, years, penalty):
    """Ratings and counted results by solving the normal equations in one piece."""
    rows = []
    for race, year in years.items():
        classified = [r for r in results if r[0] == race and r[3] is not None]
        if len(classified) > 1:
            for _, driver, team, position in classified:
                ahead = sum(other[3] < position for other in classified)
                rows.append((driver, (team, year), 1 - ahead / (len(classified) - 1) - 0.5))
    numbers = {name: i for i, name in enumerate(dict.fromkeys([("driver", r[0]) for r in rows] + [("car", r[1]) for r in rows]))}
    a = np.zeros((len(rows), len(numbers)))
    for i, (driver, car, _) in enumerate(rows):
        a[i, numbers["driver", driver]] = a[i, numbers["car", car]] = 1
    x = np.linalg.solve(a.T @ a + penalty * np.eye(len(numbers)), a.T @ np.array([r[2] for r in rows]))
    return {name: (0.5 + x[i], sum(r[0] == name for r in rows)) for (kind, name), i in numbers.items() if kind == "driver"}


@pytest.mark.parametrize("penalty", [10, 0.5])
def test_ratings_match_the_exact_solution(spark, penalty):
    pick = random.Random(7)
    years = {race: 2000 + race // 12 for race in range(60)}  # made-up races, some without classified cars
    results = []
    for race in [*years, 999]:  # race 999 does not exist
        drivers = pick.sample(range(25), pick.choice([0, 1, 2, 8, 8, 8]))
        for place, driver in enumerate(sorted(drivers, key=lambda d: d + pick.randint(0, 12)), 1):
            position = pick.choice([place, place, place, max(1, place - 1), None])
            results.append((race, driver, (driver + years.get(race, 0)) % 7, position))
    results += [(0, 3, 1, 1), (0, 3, 2, 2)]  # one driver twice in a race
    found = driver_strength(
        spark.createDataFrame(results, "race_id long, driver_id long, constructor_id long, position int"),
        spark.createDataFrame(list(years.items()), "race_id long, race_year int"),
        spark.createDataFrame([(d, None if d == 4 else "Ann Lee") for d in range(3, 25)], "driver_id long, name string"),
        penalty,
    ).collect()
    wanted = exact(results, years, penalty)
    assert {r.driver_id: r.results for r in found} == {driver: n for driver, (_, n) in wanted.items()}
    assert max(abs(r.strength - wanted[r.driver_id][0]) for r in found) < 0.0005
    assert {r.driver_name for r in found if r.driver_id in (0, 1, 2, 4)} == {None}


def test_no_results_and_no_penalty(spark):
    results = spark.createDataFrame([], "race_id long, driver_id long, constructor_id long, position int")
    races = spark.createDataFrame([], "race_id long, race_year int")
    drivers = spark.createDataFrame([], "driver_id long, name string")
    assert driver_strength(results, races, drivers).count() == 0
    with pytest.raises(ValueError):
        driver_strength(results, races, drivers, penalty=0)
