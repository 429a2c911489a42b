"""Audit columns added to every processed dataset."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_time_column(as_of: datetime | None = None) -> Column:
    """The load time as a timestamp column.

    With ``as_of`` every row of every table of a run carries that instant (naive
    values are read as UTC); without it, the time the query started, which Spark
    fixes once per query.
    """
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of).cast("timestamp")


def stamp_ingestion_date(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Append the load time as ``ingestion_date``."""
    return df.withColumn("ingestion_date", load_time_column(as_of))


def tag_data_source(df: DataFrame, source: str = "") -> DataFrame:
    """Append the job's data-source parameter as ``data_source`` (default the empty string)."""
    return df.withColumn("data_source", F.lit(source if source is not None else "").cast("string"))
