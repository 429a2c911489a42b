"""Command line: refresh the layers from delivered files, or run a report over the stored tables.

    python -m paddock refresh --raw-root s3://feeds/f1 --lake s3://lake/f1 [--data-source ergast]
    python -m paddock load-new --deliveries s3://feeds/f1/weekends --store s3://lake/f1-races
    python -m paddock report dominant_drivers --lake s3://lake/f1 [--param first_year=2001 ...]

``refresh`` expects the delivered layout under ``--raw-root`` (override single
datasets with ``--raw name=path``): circuits.csv, races.csv, constructors.json,
drivers.json, results.json, pit_stops.json, lap_times_split*.csv and a
qualifying folder or qualifying_split*.json. ``load-new`` adds the race files that no earlier
call has loaded, from one folder for each of results, lap_times, pit_stops and qualifying.
``report`` reads the presentation (or, for the pace reports,
processed) tables stored under ``--lake`` and prints the result (``--output``
writes it as Parquet instead).
The Spark session comes from the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import catalog, layers, reports, timing
from paddock.settings import PRESENTATION_DB
from paddock.sources.datasets import dataset
from paddock.streaming import deliveries

# Where each dataset sits under a raw root, as the feeds deliver them.
DELIVERED_LAYOUT = {
    "circuits": "circuits.csv",
    "races": "races.csv",
    "constructors": "constructors.json",
    "drivers": "drivers.json",
    "results": "results.json",
    "pit_stops": "pit_stops.json",
    "lap_times": "lap_times_split*.csv",
    "qualifying": "qualifying*",  # a folder, or files named qualifying_split*.json
}

# Reports by name, with the table each one reads (presentation tables by name,
# processed datasets as "processed:<dataset>").
REPORTS = {
    "dominant_drivers": ("calculated_race_results", reports.dominant_drivers),
    "dominant_teams": ("calculated_race_results", reports.dominant_teams),
    "dominant_drivers_ranked": ("calculated_race_results", reports.dominant_drivers_ranked),
    "dominant_driver_seasons_ranked": (
        "calculated_race_results",
        reports.dominant_driver_seasons_ranked,
    ),
    "top_dominant_drivers": ("calculated_race_results", reports.top_dominant_drivers),
    "top_drivers_by_season": ("calculated_race_results", reports.top_drivers_by_season),
    "driver_standings": ("race_results", reports.driver_standings),
    "driver_standings_ranked": ("race_results", reports.driver_standings_ranked),
    "constructor_standings": ("race_results", reports.constructor_standings),
    "race_classification": ("race_results", reports.race_classification),
    "season_totals": ("race_results", reports.season_totals),
    "driver_season_totals": ("race_results", reports.driver_season_totals),
    "driver_points_in_season": ("race_results", reports.driver_points_in_season),
    "driver_season_rank": ("race_results", reports.driver_season_rank),
    "driver_lap_summary": ("processed:lap_times", timing.lap_summary),
    "pit_stop_summary": ("processed:pit_stops", timing.pit_stop_summary),
    "fastest_laps": ("processed:lap_times", timing.fastest_laps),
}


def raw_paths(raw_root: str, overrides: Sequence[str] = ()) -> dict[str, str]:
    """Paths of the eight raw datasets under ``raw_root``, with ``name=path`` overrides."""
    paths = {name: f"{raw_root.rstrip('/')}/{rel}" for name, rel in DELIVERED_LAYOUT.items()}
    for item in overrides:
        name, _, path = item.partition("=")
        if name not in paths or not path:
            raise SystemExit(f"--raw expects name=path with a dataset name, got {item!r}")
        paths[name] = path
    return paths


def _params(items: Sequence[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for item in items:
        key, _, value = item.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
        if key == "seasons":  # a list such as 2019,2020
            out[key] = [int(season) for season in value.split(",")]
    return out


def report_input(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The table a report reads: a presentation table, or ``processed:<dataset>``."""
    if name.startswith("processed:"):
        return layers.processed_dataset(spark, dataset(name.split(":", 1)[1]), lake)
    return presentation_table(spark, lake, name)


def presentation_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """A presentation table of ``lake``, registered from there unless this session has done so."""
    table = f"{PRESENTATION_DB}.{name}"
    if not catalog.lies_over(spark, table, layers.presentation_path(lake, name)):
        catalog.create_database(spark, PRESENTATION_DB, layers.database_path(lake, PRESENTATION_DB))
        df = spark.read.parquet(layers.presentation_path(lake, name))
        catalog.register_parquet_table(
            spark, table, layers.presentation_path(lake, name), df.schema.toDDL()
        )
    return spark.table(table)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="rebuild the raw, processed and presentation layers")
    refresh.add_argument("--raw-root", required=True)
    refresh.add_argument("--raw", action="append", default=[], metavar="NAME=PATH")
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--data-source", default="")
    refresh.add_argument(
        "--flat-results",
        action="store_true",
        help="store processed results without one folder per race",
    )
    load = commands.add_parser("load-new", help="add newly delivered races without reloading earlier ones")
    load.add_argument("--deliveries", required=True)
    load.add_argument("--store", required=True)
    load.add_argument("--data-source", default="")
    report = commands.add_parser("report", help="run a report over the presentation tables")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--lake", required=True)
    report.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    report.add_argument("--rows", type=int, default=50, help="print at most this many rows (default 50)")
    report.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName("paddock").getOrCreate()
    if args.command == "refresh":
        result = layers.refresh_all_layers(
            spark,
            raw_paths(args.raw_root, args.raw),
            args.lake,
            data_source=args.data_source,
            partition_results=not args.flat_results,
        )
        result.show(len(DELIVERED_LAYOUT) * 3, truncate=False)
        return result
    if args.command == "load-new":
        folders = {ds.name: f"{args.deliveries.rstrip('/')}/{ds.name}" for ds in deliveries.RACE_FEEDS}
        result = deliveries.refresh(spark, folders, args.store, args.data_source)
        result.groupBy("table_name").agg(F.count("*").alias("races"), F.sum("row_count").alias("rows")).show()
        return result
    table, build = REPORTS[args.name]
    result = build(report_input(spark, args.lake, table), **_params(args.param))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
        if (total := result.count()) > args.rows:
            print(f"{args.rows} of {total} rows; --rows prints more, --output stores all")
    return result
