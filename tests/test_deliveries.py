"""Race feeds loaded delivery by delivery: any split, repeat, stop or restart gives the same rows."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from paddock.plans.ingest import processed_frame
from paddock.sources.datasets import LAP_TIMES, RESULTS
from paddock.sources.readers import read_raw_parquet
from paddock.streaming import deliveries as load

FIRST, SECOND = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)


def laps(folder, name, rows):
    """One made-up delivery of lap times, as the feed writes it."""
    Path(folder).mkdir(exist_ok=True)
    lines = "".join(f'{race},{driver},{lap},1,"1:30.000",{90_000 + lap}\n' for race, driver, lap in rows)
    Path(folder, name).write_text(lines)


def stored(spark, store, ds=LAP_TIMES):
    rows = load.stored_rows(spark, ds, store).select("race_id", "driver_id", "lap", "milliseconds", "ingestion_date").collect()
    return sorted(map(tuple, rows))


def run(spark, folder, store, as_of=FIRST, **options):
    load.start_loading(spark, LAP_TIMES, folder, store, "feed", as_of, **options).awaitTermination()


def test_each_row_is_stored_once_with_the_time_of_its_run(spark, scratch):
    folder, store = f"{scratch}/laps", f"{scratch}/store"
    assert stored(spark, store) == []
    laps(folder, "a.csv", [(1, 1, 1), (1, 1, 2), (1, 1, 2)])
    run(spark, folder, store)
    run(spark, folder, store, SECOND)  # nothing new
    laps(folder, "b.csv", [(1, 1, 2), (1, 2, 1), (99, 1, 1)])  # one lap comes again, one race is unknown
    run(spark, folder, store, SECOND)
    assert stored(spark, store) == [
        (1, 1, 1, 90_001, FIRST), (1, 1, 2, 90_002, FIRST), (1, 2, 1, 90_001, SECOND), (99, 1, 1, 90_001, SECOND)
    ]
    assert {row.data_source for row in load.stored_rows(spark, LAP_TIMES, store).collect()} == {"feed"}


@pytest.mark.parametrize("seed", [1, 2])
def test_a_stop_halfway_and_a_lost_commit_change_nothing(spark, scratch, seed):
    pick = random.Random(seed)
    rows = [(race, driver, lap) for race in range(6) for driver in range(5) for lap in range(8)]
    split = [pick.choices(rows, k=60) for _ in range(4)] + [[row] for row in pick.sample(rows, 2)]
    folder, store = f"{scratch}/laps", f"{scratch}/store"
    for number, part in enumerate(split):
        laps(folder, f"{number}.csv", part)

    query = load.start_loading(spark, LAP_TIMES, folder, store, as_of=FIRST, files_per_batch=1)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.05)
    query.stop()
    # A machine that fails between storing a batch and noting that it is done leaves this behind.
    commits = Path(store, "_progress", "lap_times", "commits")
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    Path(commits, f".{last.name}.crc").unlink(missing_ok=True)

    laps(folder, "late.csv", rows[:40])
    run(spark, folder, store)
    wanted = {row for part in split for row in part} | set(rows[:40])
    assert [row[:3] for row in stored(spark, store)] == sorted(wanted)


def test_old_versions_of_the_keys_are_given_up(spark, scratch):
    """A run notes and keeps the last batches only, and leaves the session's own setting alone."""
    name = "spark.sql.streaming.minBatchesToRetain"
    before = spark.conf.get(name)
    folder, store = f"{scratch}/laps", f"{scratch}/store"
    for lap in range(8):
        laps(folder, f"{lap}.csv", [(1, 1, lap)])
    run(spark, folder, store, files_per_batch=1)
    assert len(stored(spark, store)) == 8
    assert len([p for p in Path(store, "_progress", "lap_times", "commits").iterdir() if p.name.isdigit()]) < 8
    assert spark.conf.get(name) == before


def test_all_feeds_store_what_a_full_load_stores_without_copies(spark, data_root, scratch):
    """The given tables in three deliveries, the second one repeating part of the first."""
    source = data_root / "odd"
    paths = {ds.name: f"{scratch}/in/{ds.name}" for ds in load.RACE_FEEDS}
    part = F.pmod(F.xxhash64("raceId"), F.lit(3))
    for number, which in enumerate([part == 0, part < 2, part == 2]):
        for ds in load.RACE_FEEDS:
            rows = read_raw_parquet(spark, ds, f"{source}/{ds.name}.parquet").where(which)
            rows.write.mode("append").parquet(paths[ds.name])
        counts = load.refresh(spark, paths, f"{scratch}/store", as_of=FIRST, file_format="parquet")
    con = duckdb.connect()
    wanted = []
    for ds in load.RACE_FEEDS:
        key = ", ".join(dict(ds.columns)[name] for name in ds.key)
        sql = f"SELECT raceId, count(*) FROM (SELECT DISTINCT raceId, {key} FROM '{source}/{ds.name}.parquet') GROUP BY 1"
        wanted += [(ds.name, *row) for row in con.execute(sql).fetchall()]
    assert sorted(map(tuple, counts.collect())) == sorted(wanted)
    full = processed_frame(RESULTS, read_raw_parquet(spark, RESULTS, f"{source}/results.parquet"), FIRST).dropDuplicates(["result_id"])
    kept = load.stored_rows(spark, RESULTS, f"{scratch}/store")
    assert kept.columns == full.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, full.collect()))
