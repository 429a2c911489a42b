"""Podium forecasts: better than the average, and blind to the race they are made for."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.jobs.source import RawSource
from paddock.plans.forecast import known_on_the_grid, podium_forecast
from paddock.sources.datasets import QUALIFYING, RACES, RESULTS


def tables(spark, folder):
    source = RawSource(spark, str(folder))
    return [source.processed(ds) for ds in (RESULTS, RACES, QUALIFYING)]


def test_forecasts_beat_the_share_of_podiums_by_a_fifth(spark, data_root):
    results, races, qualifying = tables(spark, data_root / "sf0.1")
    found = podium_forecast(results, races, qualifying).toPandas()
    recent = results.join(races.where("race_year >= 2020"), "race_id", "left_semi")
    assert len(found) == found.result_id.nunique() == recent.count() >= 1000
    assert found.probability.between(0, 1).all()
    earlier = results.join(races.where("race_year < 2020"), "race_id").agg(F.avg((F.coalesce("position", F.lit(99)) <= 3).cast("int")))
    average, podium = earlier.first()[0], found.podium.astype(float)
    assert ((found.probability - podium) ** 2).mean() <= 0.8 * ((average - podium) ** 2).mean()


def test_the_outcome_of_a_race_changes_later_forecasts_only(spark, data_root):
    results, races, qualifying = tables(spark, data_root / "sf0.01")
    race = races.where("race_year = 2021").orderBy("round").first()
    here = F.col("race_id") == race.race_id
    turned = results.withColumns(
        {"position": F.when(here, 12 - F.coalesce("position", F.lit(0))).otherwise(F.col("position")), "points": F.lit(0.0), "laps": F.lit(1), "milliseconds": F.lit(9)}
    )
    before, after = (
        {r.result_id: (r.race_id, r.probability) for r in podium_forecast(table, races, qualifying).collect()} for table in (results, turned)
    )
    assert before.keys() == after.keys()
    own = [i for i, (race_id, _) in before.items() if race_id == race.race_id]
    assert own and all(abs(before[i][1] - after[i][1]) < 1e-12 for i in own)
    assert any(before[i] != after[i] for i in before)


def test_shares_count_earlier_rounds_only(spark):
    """Made-up races: driver 1 wins the first, then two races of one round, then a fourth."""
    races = spark.createDataFrame([(1, 2000, 1), (2, 2000, 2), (3, 2000, 2), (4, 2001, 1)], "race_id long, race_year int, round int")
    rows = [(race * 10, race, 1, 5, race, position) for race, position in ((1, 1), (2, 9), (3, 2), (4, None))]
    results = spark.createDataFrame([*rows, (50, 9, 1, 5, 1, 1)], "result_id long, race_id long, driver_id long, constructor_id long, grid int, position int")
    qualifying = spark.createDataFrame([(4, 1, 7), (4, 1, 7), (4, 1, 8)], "race_id long, driver_id long, position int")
    found = {r.race_id: r for r in known_on_the_grid(results, races, qualifying).collect()}
    share = {race: (podiums + 5 * 0.27) / (entered + 5) for race, podiums, entered in ((1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 2, 3))}
    assert found.keys() == share.keys()
    assert all(abs(found[race].driver - share[race]) < 1e-12 for race in share)
    assert abs(found[4].season - 0.27) < 1e-12 and found[4].qualified == 7 and not found[4].podium


def test_no_earlier_season_gives_the_average(spark, data_root):
    found = podium_forecast(*tables(spark, data_root / "odd"), first_season=1900)
    assert {r.probability for r in found.select("probability").distinct().collect()} == {0.27}
