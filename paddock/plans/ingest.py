"""The ingestion job: raw files to processed Parquet, one generic job for all eight datasets.

Each dataset is read with its declared schema, renamed to snake case, given the
audit columns and written as Parquet, replacing earlier contents. Nothing is
filtered, merged or deduplicated: repeated raw rows stay repeated, and rows whose
references point nowhere are kept. The job is one scan-project-write stage per
dataset; the two partitioned datasets add one range split before the write
(see ``paddock.sources.writers``), so each partition value lands in few files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.audit import stamp_ingestion_date, tag_data_source
from paddock.plans.catalog import register_parquet_table
from paddock.settings import PROCESSED_DB
from paddock.sources.datasets import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    Dataset,
)
from paddock.sources.readers import read_parquet, read_raw
from paddock.sources.writers import write_parquet


# Folder name Spark gives the rows whose partition value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _column(source) -> Column:
    return F.col(source) if isinstance(source, str) else source()


def processed_frame(
    ds: Dataset,
    raw: DataFrame,
    as_of: datetime | None = None,
    data_source: str = "",
) -> DataFrame:
    """The processed form of a raw DataFrame: renamed, derived and audit columns, in order."""
    projected = raw.select(*[_column(src).alias(name) for name, src in ds.columns])
    return tag_data_source(stamp_ingestion_date(projected, as_of), data_source)


def processed_schema(spark: SparkSession, ds: Dataset) -> str:
    """DDL of the processed dataset, found by analysing the transform (no data is read)."""
    empty = spark.createDataFrame([], ds.raw_schema)
    return processed_frame(ds, empty).schema.toDDL()


def read_processed(spark: SparkSession, ds: Dataset, path: str) -> DataFrame:
    """Read a processed dataset back, partition columns restored with their declared types.

    Columns come back in the processed order (a partition column would otherwise
    come last), and filters on partition columns prune folders.
    """
    return read_parquet(spark, path, processed_schema(spark, ds)).select(*ds.processed_columns)


def read_partition(spark: SparkSession, ds: Dataset, path: str, value) -> DataFrame:
    """Read the rows of one value of a dataset's (single) partition column.

    Only that value's folder is listed, not the whole dataset; the partition
    column is restored from the folder name with its declared type. A value
    without a folder gives no rows; ``None`` reads the rows whose value is NULL.
    """
    (column,) = ds.partition_by
    name = NULL_PARTITION if value is None else value
    folder = f"{path.rstrip('/')}/{column}={name}"
    schema = processed_schema(spark, ds)
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(folder)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*ds.processed_columns)


def ingest(
    spark: SparkSession,
    ds: Dataset,
    raw_path: str | list[str],
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
    partition_by: Sequence[str] | None = None,
    table: str | None = None,
    raw: DataFrame | None = None,
    read_back: bool = True,
) -> DataFrame | None:
    """Load one raw dataset into its processed Parquet dataset and return what was stored.

    ``partition_by`` overrides the dataset's partitioning (``()`` for none);
    ``table`` also registers the result under that name; ``raw`` supplies an
    already-read raw DataFrame instead of reading ``raw_path``. With
    ``read_back=False`` nothing is returned, which spares listing the stored
    folders when the caller reads them another way.
    """
    source = raw if raw is not None else read_raw(spark, ds, raw_path)
    parts = ds.partition_by if partition_by is None else tuple(partition_by)
    write_parquet(processed_frame(ds, source, as_of, data_source), out_path, parts, ds.cluster_by)
    if table is not None:
        register_parquet_table(spark, table, out_path, processed_schema(spark, ds))
    elif spark.catalog.tableExists(f"{PROCESSED_DB}.{ds.name}"):
        # The table may lie over these files, whose listing it keeps.
        spark.catalog.refreshTable(f"{PROCESSED_DB}.{ds.name}")
    return read_processed(spark, ds, out_path) if read_back else None


def ingest_circuits(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Circuits: drop url; rename id, ref and the three coordinates."""
    return ingest(spark, CIRCUITS, raw_path, out_path, data_source, as_of)


def ingest_races(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Races: merge date and start time into race_timestamp; one folder per season."""
    return ingest(spark, RACES, raw_path, out_path, data_source, as_of)


def ingest_constructors(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Constructors: drop url; rename id and ref. Teams sharing a name stay separate."""
    return ingest(spark, CONSTRUCTORS, raw_path, out_path, data_source, as_of)


def ingest_drivers(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Drivers: flatten the name object to 'forename surname'; drop url."""
    return ingest(spark, DRIVERS, raw_path, out_path, data_source, as_of)


def ingest_results(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
    partitioned: bool = True,
) -> DataFrame:
    """Results: snake-case names, statusId dropped; one folder per race unless ``partitioned=False``."""
    parts = None if partitioned else ()
    return ingest(spark, RESULTS, raw_path, out_path, data_source, as_of, partition_by=parts)


def ingest_pit_stops(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Pit stops from multi-line JSON; stop and duration stay text."""
    return ingest(spark, PIT_STOPS, raw_path, out_path, data_source, as_of)


def ingest_lap_times(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Lap times from several headerless CSV files read as one table."""
    return ingest(spark, LAP_TIMES, raw_path, out_path, data_source, as_of)


def ingest_qualifying(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    data_source: str = "",
    as_of: datetime | None = None,
) -> DataFrame:
    """Qualifying from several multi-line JSON files; empty session times stay empty text."""
    return ingest(spark, QUALIFYING, raw_path, out_path, data_source, as_of)
