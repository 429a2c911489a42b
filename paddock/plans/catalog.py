"""Tables, views and SQL access over the session catalog.

Layers live in their own databases (``f1_raw``, ``f1_processed``,
``f1_presentation``). Raw tables are external: they point at the delivered
files and dropping one leaves its files in place. Processed and presentation
tables are stored as Parquet at explicit paths, so a rerun replaces them, also
from a new process whose catalog has never seen them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.settings import RAW_DB
from paddock.sources.datasets import DATASETS, Dataset
from paddock.sources.writers import write_parquet


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's database if it is missing (an existing one keeps its location)."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{where}")


def use_database(spark: SparkSession, name: str) -> None:
    """Resolve bare table names in one database."""
    spark.catalog.setCurrentDatabase(name)


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Resolve bare table names in one database for a while; the earlier one is current again afterwards."""
    before = spark.catalog.currentDatabase()
    use_database(spark, name)
    try:
        yield
    finally:
        use_database(spark, before)


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a table before it is redefined; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def external_table(spark: SparkSession, name: str, ds: Dataset, path: str) -> DataFrame:
    """(Re)define ``name`` as an external table over a raw dataset's files.

    Uses the dataset's declared raw schema, format and reader options (header
    line, multi-line JSON); ``path`` may be a file or a folder of files. The files
    are never copied. Safe to rerun.
    """
    options = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in ds.read_options.items())
    options_sql = f" OPTIONS ({options})" if options else ""
    drop_table_if_exists(spark, name)
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({ds.raw_schema}) USING {ds.raw_format}"
        f"{options_sql} LOCATION {_quote(path)}"
    )
    return spark.table(name)


def register_parquet_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """(Re)define ``name`` as an external Parquet table over the dataset at ``path``.

    The table carries the full schema; partition folders are discovered when the
    table is read, so registering never lists them and a rerun simply redefines
    the table over the freshly written files.
    """
    drop_table_if_exists(spark, name)
    spark.sql(f"CREATE TABLE {_ident(name)} ({schema}) USING parquet LOCATION {_quote(path)}")
    return spark.table(name)


def create_table_as_select(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Store a query's rows as a Parquet table, replacing earlier contents.

    With ``path`` the table is external at that folder, so reruns succeed also
    from a new process whose catalog does not know the table; without it the
    table is managed by its database.
    """
    if path is None:
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return spark.table(name)
    write_parquet(df, path, partition_by)
    return register_parquet_table(spark, name, path, df.schema.toDDL())


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL in this session only."""
    df.createOrReplaceTempView(name)
    return df


def global_temp_view(df: DataFrame, name: str) -> str:
    """Share a DataFrame with every session of the application; returns its qualified name.

    Other sessions read it as ``global_temp.<name>``; the bare name does not resolve.
    """
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def temp_view_from_sql(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Name a SQL query as a session view."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {_ident(name)} AS {query}")
    return spark.table(name)


def sql_parameterized(spark: SparkSession, text: str, **params: Any) -> DataFrame:
    """Run SQL with values bound as named parameters (``:name``), never pasted into the text."""
    return spark.sql(text, args=params)


def show_tables(spark: SparkSession, database: str) -> DataFrame:
    """A database's tables as rows: database, table_name, is_temporary.

    ``SHOW TABLES`` also lists the session's views; they are filtered out, so only
    the database's own tables remain.
    """
    listing = spark.sql(f"SHOW TABLES IN {_ident(database)}")
    return listing.filter(~F.col("isTemporary")).select(
        F.col("namespace").alias("database"),
        F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def list_tables(spark: SparkSession, databases: Iterable[str]) -> DataFrame:
    """show_tables over several databases, as one DataFrame."""
    frames = [show_tables(spark, db) for db in databases]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def row_counts(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (database, table): database, table_name, row_count read through the table.

    A lazy union of counts; Spark answers plain Parquet counts from file footers.
    """
    frames = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(db).alias("database"), F.lit(name).alias("table_name"), "row_count"
        )
        for db, name in tables
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def register_raw_layer(
    spark: SparkSession,
    raw_paths: Mapping[str, str],
    database: str = RAW_DB,
    location: str | None = None,
) -> DataFrame:
    """Expose the eight raw datasets as external tables in ``database`` and count their rows.

    ``raw_paths`` maps each dataset name to its files (file, folder or glob).
    Rerunnable: each table is dropped and defined again over the same files.
    """
    create_database(spark, database, location)
    for ds in DATASETS:
        external_table(spark, f"{database}.{ds.name}", ds, raw_paths[ds.name])
    return row_counts(spark, [(database, ds.name) for ds in DATASETS])


def lies_over(spark: SparkSession, table: str, path: str) -> bool:
    """Whether ``table`` exists and its files are those at ``path``."""
    if not spark.catalog.tableExists(table):
        return False
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(table)}").where("col_name = 'Location'").first()
    return details is not None and _plain(details["data_type"]) == _plain(path)


def _plain(path: str) -> str:
    """``path`` without a trailing slash and without the scheme of local files."""
    return re.sub(r"^file:/+", "/", path.rstrip("/"))
