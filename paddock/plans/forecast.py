"""Podium forecasts made before a race starts.

A logistic regression learns from the seasons before ``first_season`` how the chance of a podium
follows from what is known on the grid: the starting place, the place in qualifying, how many
cars start, and how often driver, team and driver in this team stood on the podium in earlier
races. Those shares are pulled towards the average until there are enough races to tell.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

# Earlier races that weigh as much as the average does, and the average itself: three of about eleven cars.
PRIOR_RACES = 5
PRIOR_SHARE = 0.27

# Whose earlier races count: "season" is the team with this year's car.
HISTORIES = {
    "driver": ["driver_id"],
    "team": ["constructor_id"],
    "season": ["constructor_id", "race_year"],
    "pair": ["driver_id", "constructor_id"],
}


def _earlier(entries: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """For each of ``keys`` and round, ``name``: the share of podiums in all earlier rounds.

    Rounds are summed up first, so a window holds one row per round, however many results.
    """
    before = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    podiums, races = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("podiums", "races"))
    share = (podiums + PRIOR_RACES * PRIOR_SHARE) / (races + PRIOR_RACES)
    rounds = entries.groupBy(*keys, "at").agg(F.sum(F.col("podium").cast("int")).alias("podiums"), F.count(F.lit(1)).alias("races"))
    return rounds.select(*keys, "at", share.alias(name))


def known_on_the_grid(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result of an existing race: its outcome ``podium``, and columns known before the start.

    Races of a season with the same round number take place at once: none knows of the other.
    """
    qualified = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualified"))
    when = races.select("race_id", "race_year", (F.col("race_year") * 100_000 + F.col("round")).alias("at"))
    cars = F.count(F.lit(1)).over(Window.partitionBy("race_id"))
    entries = (
        results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "position")
        .join(when, "race_id")
        .join(qualified, ["race_id", "driver_id"], "left")
        .withColumns({"podium": F.coalesce(F.col("position") <= 3, F.lit(False)), "cars": cars})
        .drop("position")
    )
    found = entries
    for name, keys in HISTORIES.items():
        found = found.join(_earlier(entries, name, keys), [*dict.fromkeys([*keys, "at"])], "left")
    # A start from the pit lane (0) is a start behind all others.
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("cars") + 1)
    return found.withColumns({"slot": slot, "qualified": F.coalesce("qualified", slot)})


def _features() -> dict[str, Column]:
    odds = {name: F.log(F.col(name) / (1 - F.col(name))) for name in HISTORIES}
    return odds | {
        "from_slot": F.log("slot"),
        "slots_behind": F.col("slot") / F.col("cars"),
        "from_qualifying": F.log("qualified"),
        "few_cars": F.log(F.lit(3) / F.greatest("cars", F.lit(3))),
    }


def podium_forecast(results: DataFrame, races: DataFrame, qualifying: DataFrame, first_season: int = 2020) -> DataFrame:
    """The chance of a podium for every result of an existing race from ``first_season`` on.

    Returns ``result_id``, ``race_year``, ``race_id``, ``driver_id``, ``podium`` (what happened) and
    ``probability``. The outcome of a race has no effect on its own forecasts, only on later
    ones. Where the seasons before ``first_season`` have no podium or nothing else, every forecast is
    the average.
    """
    named = _features()
    rows = known_on_the_grid(results, races, qualifying).withColumns(named)
    ensure_checkpoint_dir(results.sparkSession)
    rows = VectorAssembler(inputCols=list(named), outputCol="features").transform(rows).checkpoint()
    earlier, wanted = rows.where(F.col("race_year") < first_season), rows.where(F.col("race_year") >= first_season)
    learned = earlier.select(F.col("podium").cast("double").alias("label"), "features")
    if learned.select("label").distinct().count() < 2:
        probability = F.lit(PRIOR_SHARE)
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(learned)
        wanted = model.transform(wanted)
        probability = vector_to_array("probability")[1]
    return wanted.select("result_id", "race_year", "race_id", "driver_id", "podium", probability.alias("probability"))
