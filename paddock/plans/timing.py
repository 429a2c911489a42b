"""Race pace from the timing feeds: lap times and pit stops per race and driver.

Both feeds repeat some rows as exact copies. Copies are removed by grouping on the
feed's natural key (race, driver, lap or stop) before measuring; the grouping runs
partial aggregation map-side, so repeated rows and a driver who holds a large
share of all laps collapse. Rows are first dealt out by race and driver, which
both groupings need, so each feed is shuffled once. The number of tasks follows from
the number of rows, so a task needs no more memory when the feeds grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

# About as many laps or stops are grouped and sorted by one task.
ROWS_PER_TASK = 1_000_000


def _tasks(*feeds: DataFrame) -> int:
    """How many tasks the rows of ``feeds`` are dealt out to: one per core, or more for many rows.

    Counting a Parquet feed reads its footers only.
    """
    cores = feeds[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(sum(feed.count() for feed in feeds) / ROWS_PER_TASK))


def lap_summary(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps completed, best, mean and total lap time in milliseconds.

    One lap counts once however often the feed repeats it.
    """
    laps = lap_times.repartition(_tasks(lap_times), "race_id", "driver_id").groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").alias("milliseconds")
    )
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
        F.sum("milliseconds").alias("total_ms"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: number of stops, total and longest stationary time in milliseconds.

    One stop counts once however often the feed repeats it.
    """
    stops = pit_stops.repartition(_tasks(pit_stops), "race_id", "driver_id").groupBy("race_id", "driver_id", "stop").agg(
        F.min("milliseconds").alias("milliseconds")
    )
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
    )


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Each race's fastest lap: race, driver, lap and time; drivers tied on the best time all appear.

    The best time per race is a map-side combined minimum (copies do not change
    it), joined back to the laps on (race, time); copies of a fastest lap are
    then removed from the few rows that remain, so the full lap table is
    shuffled at most once.
    """
    best = lap_times.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    fastest = lap_times.join(best, on=["race_id", "milliseconds"], how="inner")
    return fastest.select("race_id", "driver_id", "lap", "milliseconds").dropDuplicates()


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Each result beside its driver's best qualifying position in that race, and places gained.

    A driver's qualifying rows for a race are reduced to the best (lowest)
    position first, map-side, so repeated rows change nothing and the join
    adds no rows. Every result stays: qualifying_position is NULL without a
    qualifying entry, finish_position is NULL for a car that was not classified,
    and places_gained is NULL where either is.
    places_gained = qualifying_position - finish_position (positive when the
    driver finished ahead of where they qualified).
    """
    best = qualifying.groupBy("race_id", "driver_id").agg(
        F.min("position").alias("qualifying_position")
    )
    finished = results.select(
        "result_id", "race_id", "driver_id", "grid", F.col("position").alias("finish_position")
    )
    return finished.join(best, on=["race_id", "driver_id"], how="left").select(
        "result_id",
        "race_id",
        "driver_id",
        "qualifying_position",
        "grid",
        "finish_position",
        (F.col("qualifying_position") - F.col("finish_position")).alias("places_gained"),
    )


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Each car's elapsed time after every lap, and its gaps to the leader and to the car in front.

    Cars are compared on the same lap of the same race. The laps are dealt out by race once,
    which serves the removal of copies and all windows; a race has cars times laps rows.
    """
    laps = (
        lap_times.repartition(_tasks(lap_times), "race_id")
        .groupBy("race_id", "driver_id", "lap")
        .agg(F.min("position").alias("position"), F.min("milliseconds").alias("milliseconds"))
    )
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    same_lap = Window.partitionBy("race_id", "lap")
    in_front = same_lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    elapsed = F.col("elapsed_ms")
    return laps.withColumn("elapsed_ms", F.sum("milliseconds").over(so_far)).select(
        "race_id",
        "driver_id",
        "lap",
        "position",
        "elapsed_ms",
        (elapsed - F.min("elapsed_ms").over(same_lap)).alias("gap_to_leader_ms"),
        (elapsed - F.max("elapsed_ms").over(in_front)).alias("gap_to_next_ms"),
    )


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pace and tyre wear of every stint, the laps a car drives between two stops.

    A stop ends the stint with its lap. The pace is that of the laps without a stop:
    ``best_ms``, ``average_ms``, and the times that a line through them (least squares) gives for
    the first and the last lap of the stint, NULL with fewer than two such laps. Races without any
    stop on record are left out; there every lap would seem one stint.

    Laps and stops become one table of events first, so both feeds are dealt out once by car and
    race, and a stop on a lap without a time still ends a stint.
    """
    event = ["race_id", "driver_id", "lap"]
    laps = lap_times.join(pit_stops.select("race_id").distinct(), "race_id", "left_semi")
    events = (
        laps.select(*event, "milliseconds", F.lit(True).alias("driven"), F.lit(False).alias("stopped"))
        .unionAll(pit_stops.select(*event, F.lit(None).cast("int"), F.lit(False), F.lit(True)))
        .repartition(_tasks(lap_times, pit_stops), "race_id", "driver_id")
        .groupBy(*event)
        .agg(F.min("milliseconds").alias("ms"), F.max("driven").alias("driven"), F.max("stopped").alias("stopped"))
    )
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.coalesce(F.sum(F.col("stopped").cast("int")).over(earlier), F.lit(0)) + 1).cast("int")
    clear = F.when(~F.col("stopped"), F.col("ms"))
    # The line is made of sums of whole numbers, which are exact in any order of the rows.
    y = F.when(F.col("lap").isNotNull(), clear).cast("double")
    x = F.when(y.isNotNull(), F.col("lap")).cast("double")
    stints = (
        events.withColumn("stint", stint)
        .where("driven")
        .groupBy("race_id", "driver_id", "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.min(clear).alias("best_ms"),
            F.avg(clear).alias("average_ms"),
            F.count(x).alias("n"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
    )

    def on_line(lap: str) -> Column:
        """The line passes through the middle of the laps at their average time."""
        n, x, y = F.col("n"), F.col("x"), F.col("y")
        slope = (n * F.col("xy") - x * y) / (n * F.col("xx") - x * x)
        return F.when(n > 1, (y + slope * (n * F.col(lap) - x)) / n)

    return stints.select(
        "race_id", "driver_id", "stint", "first_lap", "last_lap", "laps", "best_ms", "average_ms",
        on_line("first_lap").alias("start_pace_ms"), on_line("last_lap").alias("end_pace_ms"),
    )


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Each pit stop with the rivals up to ``window_ms`` ahead who stopped later, and who won the place.

    Cars are compared by elapsed time: on the lap before the stop, and on the lap after the rival's
    stop, if neither stopped again by then. ``gained`` tells that the car is in front there.

    Rivals are found by a range join: elapsed time is cut into pieces of ``window_ms``, and a
    stopping car meets only the cars in its own piece and the one before. The joins read the cars'
    times four times, so these are computed once and kept in the checkpoint folder. All joins are
    within a race, so the times are dealt out by race, over as many tasks as they need.
    """
    ensure_checkpoint_dir(lap_times.sparkSession)
    tasks = _tasks(lap_times, pit_stops)
    event = ["race_id", "driver_id", "lap"]
    events = (
        lap_times.select(*event, "milliseconds", F.lit(True).alias("driven"), F.lit(False).alias("stopped"))
        .unionAll(pit_stops.select(*event, F.lit(None).cast("int"), F.lit(False), F.lit(True)))
        .repartition(tasks, "race_id", "driver_id")
        .groupBy(*event)
        .agg(F.min("milliseconds").alias("ms"), F.max("driven").alias("driven"), F.max("stopped").alias("stopped"))
    )
    car = Window.partitionBy("race_id", "driver_id")
    later = car.orderBy(F.desc("lap")).rowsBetween(Window.unboundedPreceding, -1)
    cars = (
        events.withColumn("elapsed_ms", F.sum("ms").over(car.orderBy("lap")))
        .withColumn("then_stop", F.last(F.when(F.col("stopped"), F.col("lap")), ignorenulls=True).over(later))
        .withColumn("stop", F.last(F.when(F.col("stopped"), F.struct("lap", "then_stop")), ignorenulls=True).over(later))
        .where("driven")
        .select(*event, "elapsed_ms", F.col("stop.lap").alias("stop_lap"), F.col("stop.then_stop").alias("then_stop"))
        .checkpoint()
        .repartition(tasks, "race_id")
    )
    piece = F.floor(F.col("elapsed_ms") / window_ms)
    stopping = cars.where("stop_lap = lap + 1").withColumn("piece", F.explode(F.array(piece, piece - 1))).alias("own")
    rivals = cars.where("stop_lap > lap + 1").withColumn("piece", piece).alias("rival")
    gap = F.col("own.elapsed_ms") - F.col("rival.elapsed_ms")
    after = F.col("rival.stop_lap") + 1
    pairs = (
        stopping.join(
            rivals, [F.col(f"own.{c}") == F.col(f"rival.{c}") for c in ("race_id", "lap", "piece")]
        )
        .where(gap.between(1, window_ms))
        .where(F.coalesce(F.col("own.then_stop") > after, F.lit(True)))
        .where(F.coalesce(F.col("rival.then_stop") > after, F.lit(True)))
        .select(
            "own.race_id",
            "own.driver_id",
            F.col("own.stop_lap").alias("lap"),
            F.col("rival.driver_id").alias("rival_id"),
            F.col("rival.stop_lap").alias("rival_lap"),
            gap.alias("gap_before_ms"),
            after.alias("after_lap"),
        )
    )
    own_after = cars.select("race_id", "driver_id", F.col("lap").alias("after_lap"), F.col("elapsed_ms").alias("own_ms"))
    rival_after = own_after.withColumnsRenamed({"driver_id": "rival_id", "own_ms": "rival_ms"})
    gap_after = F.col("own_ms") - F.col("rival_ms")
    return (
        pairs.join(own_after, ["race_id", "driver_id", "after_lap"])
        .join(rival_after, ["race_id", "rival_id", "after_lap"])
        .select(
            *event, "rival_id", "rival_lap", "gap_before_ms", gap_after.alias("gap_after_ms"), (gap_after < 0).alias("gained")
        )
    )
