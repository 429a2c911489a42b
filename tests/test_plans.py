"""Physical plans: filters and projections reach the scans; rankings avoid one-task windows."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from paddock.jobs import circuits, reports
from paddock.jobs.source import RawSource
from paddock.plans import reports as rep


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def scans(plan: str) -> list[str]:
    """The detail blocks of the Parquet scans in a formatted plan."""
    blocks = [block.strip() for block in plan.split("\n\n")]
    return [block for block in blocks if re.match(r"\(\d+\) Scan parquet", block)]


def test_top_ten_filter_reaches_the_results_scan(spark, data_root):
    df = reports.dominant_drivers(spark, str(data_root / "sf0.001"))
    results_scan = [s for s in scans(plan_text(df)) if "results.parquet" in s][0]
    assert "LessThanOrEqual(position,10)" in results_scan
    # Only the four columns the report needs are read from the results.
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,constructorId:bigint,position:int>" in results_scan


def test_season_filter_reaches_the_races_scan(spark, data_root):
    df = reports.dominant_drivers(spark, str(data_root / "sf0.001"))
    races_scan = [s for s in scans(plan_text(df)) if "races.parquet" in s][0]
    assert "GreaterThanOrEqual(year,2001)" in races_scan and "LessThanOrEqual(year,2010)" in races_scan


def test_circuit_bound_reaches_the_circuits_scan(spark, data_root):
    df = circuits.circuit_races_left(spark, str(data_root / "sf0.001"))
    circuits_scan = [s for s in scans(plan_text(df)) if "circuits.parquet" in s][0]
    assert "LessThan(circuitId,70)" in circuits_scan
    assert "url" not in circuits_scan.split("ReadSchema:")[1]


def test_rankings_never_send_all_groups_to_one_task(spark, data_root):
    calc = RawSource(spark, str(data_root / "sf0.01")).calculated_race_results()
    plan = plan_text(rep.dominant_drivers_ranked(calc))
    blocks = [b.strip() for b in plan.split("\n\n")]
    single = [b for b in blocks if b.startswith("(") and "Exchange" in b.split("\n")[0]
              and "SinglePartition" in b]
    # The only exchange into one partition carries the per-range-partition totals
    # (at most one row per partition), never the groups being ranked.
    assert single, "expected the bounded totals exchange"
    for block in single:
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
        names = {c.strip().split("#")[0] for c in inputs.split(",")}
        assert names <= {"_rank_part", "_rank_rows"}, block
    assert "RangePartitioning" in plan or "Scan ExistingRDD" in plan


def test_top_k_never_sends_all_groups_to_one_task(spark, data_root):
    calc = RawSource(spark, str(data_root / "sf0.01")).calculated_race_results()
    plan = plan_text(rep.top_dominant_drivers(calc))
    blocks = [b.strip() for b in plan.split("\n\n")]
    for block in blocks:
        if block.startswith("(") and "Exchange" in block.split("\n")[0] and "SinglePartition" in block:
            inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
            assert {c.strip().split("#")[0] for c in inputs.split(",")} <= {"_rank_part", "_rank_rows"}


def test_row_number_limit_is_planned_per_partition(spark):
    """The k-th value of top_k_by_rank comes from a row_number filter, limited per partition."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(1000).select((F.col("id") % 7).alias("v"), (F.col("id") % 3).alias("g"))
    whole = df.withColumn("n", F.row_number().over(Window.orderBy(F.desc("v")))).filter("n <= 10")
    assert "TakeOrderedAndProject" in plan_text(whole)
    per_group = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v")))
    ).filter("n <= 10")
    assert "WindowGroupLimit" in plan_text(per_group)


def test_distinct_count_plans_two_level_aggregation(spark, data_root):
    rr = RawSource(spark, str(data_root / "sf0.01")).race_results()
    plan = plan_text(rep.driver_points_in_season(rr, 2020))
    # Partial aggregation runs before each shuffle (map-side combine).
    assert plan.count("HashAggregate") >= 4


def test_season_filter_prunes_stored_partitions(spark, tmp_path):
    """On the stored layers, a season filter prunes race folders statically and result folders dynamically."""
    from paddock.plans import layers, presentation
    from tests.test_catalog import tiny_raw_layer

    raw = tiny_raw_layer(tmp_path / "raw")
    layers.refresh_processed_layer(spark, raw, str(tmp_path / "lake"))

    def table(name):
        return spark.table(f"f1_processed.{name}")

    rr = presentation.race_results(
        table("results"), table("races"), table("circuits"), table("drivers"), table("constructors")
    )
    df = rep.season_totals(rr, 2020)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "(race_year" in plan and "= 2020)" in plan
    assert "dynamicpruning" in plan.lower()
