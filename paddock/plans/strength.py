"""Driver ratings with the car's share taken out.

A result says how good driver and car were together. Over all results every driver gets one
number and every car one, such that their sums fit the results best (least squares) while the
numbers stay small (a penalty). Drivers who change teams, and teams that change drivers, tell the
two apart.

The numbers are found by conjugate gradients. For given drivers the best cars follow directly, so
only the drivers' numbers are searched for. A step passes each driver's value to the cars they
drove and back: two joins and two sums over one row per driver and car, whatever the number of
races. Vectors stay in tables; only their products reach the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

CAR = ["constructor_id", "race_year"]

# How far a rating may be off, and steps after which the search gives up.
TOLERANCE = 0.0002
MAX_STEPS = 500


def result_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driver_id``, the car and ``score`` of each classified result: 1 for the first, 0 for the last.

    Races with fewer than two classified results do not count.
    """
    race = Window.partitionBy("race_id")
    ahead = F.rank().over(race.orderBy("position")) - 1
    return (
        results.where(F.col("position").isNotNull())
        .select("race_id", "driver_id", "constructor_id", "position")
        .join(races.select("race_id", "race_year"), "race_id")
        .select("driver_id", *CAR, ahead.alias("ahead"), F.count(F.lit(1)).over(race).alias("entries"))
        .where("entries > 1")
        .select("driver_id", *CAR, (1 - F.col("ahead") / (F.col("entries") - 1)).alias("score"))
    )


def driver_strength(results: DataFrame, races: DataFrame, drivers: DataFrame, penalty: float = 10) -> DataFrame:
    """Each driver's rating: 0.5 is average, 1 would win every race in an average car.

    Minimises the sum over results of (score - 0.5 - driver - car) squared plus ``penalty``
    (above 0) times the squares of all numbers. Returns ``driver_id``, ``driver_name`` (NULL when
    unknown), ``results`` (those that count) and ``strength``, at most ``TOLERANCE`` off its value
    at the minimum.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0: without it the ratings have no single best value")
    ensure_checkpoint_dir(results.sparkSession)
    pairs = (
        result_scores(results, races)
        .groupBy("driver_id", *CAR)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score") - 0.5).alias("above"))
        .checkpoint()
    )
    cars = pairs.groupBy(*CAR).agg((F.sum("n") + penalty).alias("weight"), F.sum("above").alias("car_above"))
    pairs = pairs.join(cars, CAR).checkpoint()

    # One row per driver: number x, what is left to explain r, direction p.
    left = F.sum(F.col("above") - F.col("n") * F.col("car_above") / F.col("weight"))
    state = pairs.groupBy("driver_id").agg(F.sum("n").alias("results"), left.alias("r")).withColumns(
        {"x": F.lit(0.0), "weight": F.col("results") + penalty, "p": F.col("r") / F.col("weight")}
    )
    for _ in range(MAX_STEPS):
        by_car = pairs.join(state.select("driver_id", "p"), "driver_id").groupBy(*CAR).agg(
            F.sum(F.col("n") * F.col("p") / F.col("weight")).alias("value")
        )
        back = pairs.join(by_car, CAR).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("value")).alias("back"))
        state = state.join(back, "driver_id").select(
            "driver_id", "results", "weight", "x", "r", "p", (F.col("weight") * F.col("p") - F.col("back")).alias("q")
        ).checkpoint()
        size, rr, rq, qq, pq = state.agg(
            F.sum(F.col("r") * F.col("r")),
            *(F.sum(F.col(a) * F.col(b) / F.col("weight")) for a, b in (("r", "r"), ("r", "q"), ("q", "q"))),
            F.sum(F.col("p") * F.col("q")),
        ).first()
        # No number can be further off than the length of r over the penalty.
        if not size or size**0.5 <= TOLERANCE * penalty:
            break
        step = rr / pq
        turn = (rr - 2 * step * rq + step * step * qq) / rr
        r = F.col("r") - step * F.col("q")
        state = state.select(
            "driver_id", "results", "weight", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"),
            (r / F.col("weight") + turn * F.col("p")).alias("p"),
        )
    else:
        raise RuntimeError(f"the ratings did not settle in {MAX_STEPS} steps")
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return state.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "results", (F.lit(0.5) + F.col("x")).alias("strength")
    )
