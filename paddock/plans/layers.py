"""The layer refreshes: raw files to processed tables to presentation tables.

Folder layout under a lake root::

    <lake>/f1_raw.db, f1_processed.db, f1_presentation.db   database folders
    <lake>/processed/<dataset>                            processed Parquet
    <lake>/presentation/<table>                           presentation Parquet

Every table is written with a static overwrite at its own path and then
registered, so a rerun (after success, after an interrupted run, or from a new
process) ends with exactly one run's rows. One load time is shared by every
table of a run.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import catalog
from paddock.plans.ingest import ingest, read_processed
from paddock.plans.presentation import calculated_race_results, race_results
from paddock.settings import LAYER_DATABASES, PRESENTATION_DB, PROCESSED_DB, RAW_DB
from paddock.sources.datasets import CIRCUITS, CONSTRUCTORS, DATASETS, DRIVERS, RACES, RESULTS, Dataset

PRESENTATION_TABLES = ("race_results", "calculated_race_results")


def processed_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/processed/{name}"


def presentation_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/presentation/{name}"


def database_path(lake: str, database: str) -> str:
    return f"{lake.rstrip('/')}/{database}.db"


def _counts(spark: SparkSession, database: str, names) -> DataFrame:
    return catalog.row_counts(spark, [(database, n) for n in names]).select(
        "table_name", "row_count"
    )


def refresh_processed_layer(
    spark: SparkSession,
    raw_paths: Mapping[str, str],
    lake: str,
    data_source: str = "",
    as_of: datetime | None = None,
    partition_results: bool = True,
) -> DataFrame:
    """Run all eight ingestions with one load time and register them in f1_processed.

    Returns one row per table: table_name and row_count, the rows stored.
    """
    load_time = as_of or datetime.now(timezone.utc)
    catalog.create_database(spark, PROCESSED_DB, database_path(lake, PROCESSED_DB))

    for ds in DATASETS:
        parts = None if (ds is not RESULTS or partition_results) else ()
        ingest(
            spark,
            ds,
            raw_paths[ds.name],
            processed_path(lake, ds.name),
            data_source=data_source,
            as_of=load_time,
            partition_by=parts,
            table=f"{PROCESSED_DB}.{ds.name}",
            read_back=False,
        )
    return _counts(spark, PROCESSED_DB, [ds.name for ds in DATASETS])


def processed_dataset(spark: SparkSession, ds: Dataset, lake: str) -> DataFrame:
    """A processed dataset of ``lake``, through its table if this session has registered it."""
    table, path = f"{PROCESSED_DB}.{ds.name}", processed_path(lake, ds.name)
    if catalog.lies_over(spark, table, path):
        return spark.table(table).select(*ds.processed_columns)
    return read_processed(spark, ds, path)


def refresh_presentation_layer(
    spark: SparkSession, lake: str, created: datetime | None = None
) -> DataFrame:
    """Build and store race_results and calculated_race_results from the processed layer.

    Reads the processed datasets under ``lake``, through the f1_processed tables
    where those lie over them (the session keeps each table's file listing); stores the results under ``lake`` and returns one row per table: table_name
    and row_count.
    """
    created = created or datetime.now(timezone.utc)

    def processed(ds):
        return processed_dataset(spark, ds, lake)

    results, races, circuits = processed(RESULTS), processed(RACES), processed(CIRCUITS)
    drivers, constructors = processed(DRIVERS), processed(CONSTRUCTORS)
    catalog.create_database(spark, PRESENTATION_DB, database_path(lake, PRESENTATION_DB))
    tables = {
        "race_results": race_results(results, races, circuits, drivers, constructors, created),
        "calculated_race_results": calculated_race_results(results, drivers, constructors, races),
    }
    for name, df in tables.items():
        store_presentation(spark, name, df, lake)
    return _counts(spark, PRESENTATION_DB, PRESENTATION_TABLES)


def store_presentation(spark: SparkSession, name: str, df: DataFrame, lake: str) -> DataFrame:
    """Store one presentation table as f1_presentation.<name>, replacing earlier contents."""
    catalog.create_database(spark, PRESENTATION_DB, database_path(lake, PRESENTATION_DB))
    return catalog.create_table_as_select(
        spark, f"{PRESENTATION_DB}.{name}", df, path=presentation_path(lake, name)
    )


def refresh_all_layers(
    spark: SparkSession,
    raw_paths: Mapping[str, str],
    lake: str,
    data_source: str = "",
    as_of: datetime | None = None,
    partition_results: bool = True,
) -> DataFrame:
    """Register the raw tables, rebuild processed and presentation layers, count every table.

    Returns 18 rows: database, table_name, row_count. ``partition_results=False``
    stores processed results without the folder-per-race layout.
    """
    load_time = as_of or datetime.now(timezone.utc)
    catalog.register_raw_layer(spark, raw_paths, RAW_DB, database_path(lake, RAW_DB))
    refresh_processed_layer(spark, raw_paths, lake, data_source, load_time, partition_results)
    refresh_presentation_layer(spark, lake, load_time)
    tables = (
        [(RAW_DB, ds.name) for ds in DATASETS]
        + [(PROCESSED_DB, ds.name) for ds in DATASETS]
        + [(PRESENTATION_DB, name) for name in PRESENTATION_TABLES]
    )
    return catalog.row_counts(spark, tables)


def list_layer_tables(spark: SparkSession) -> DataFrame:
    """The tables of the three layer databases (session and global views are not listed)."""
    return catalog.list_tables(spark, LAYER_DATABASES)
