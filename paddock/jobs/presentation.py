"""Jobs that build and store the presentation tables (see ``paddock.jobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.source import RawSource
from paddock.plans.layers import store_presentation
from paddock.settings import lake_root


def race_results(spark: SparkSession, source_dir: str, lake: str | None = None) -> DataFrame:
    """Build race_results and store it as Parquet table f1_presentation.race_results."""
    df = RawSource(spark, source_dir).race_results()
    return store_presentation(spark, "race_results", df, lake or lake_root(spark, source_dir))


def calculated_race_results(
    spark: SparkSession, source_dir: str, lake: str | None = None
) -> DataFrame:
    """Build calculated_race_results and store it as f1_presentation.calculated_race_results."""
    df = RawSource(spark, source_dir).calculated_race_results()
    return store_presentation(
        spark, "calculated_race_results", df, lake or lake_root(spark, source_dir)
    )
