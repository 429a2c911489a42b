"""Access to a folder of raw tables kept as Parquet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paddock.plans.ingest import processed_frame
from paddock.plans.presentation import calculated_race_results, race_results
from paddock.sources.datasets import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    Dataset,
)
from paddock.sources.readers import read_raw_parquet


class RawSource:
    """The raw tables under ``source_dir`` and the frames derived from them.

    Nothing is read until an action runs; the processed and presentation frames
    are plans over the raw scans.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, ds: Dataset) -> str:
        return f"{self.source_dir}/{ds.name}.parquet"

    def raw(self, ds: Dataset) -> DataFrame:
        return read_raw_parquet(self.spark, ds, self.path(ds))

    def processed(
        self, ds: Dataset, as_of: datetime | None = None, data_source: str = ""
    ) -> DataFrame:
        return processed_frame(ds, self.raw(ds), as_of, data_source)

    def race_results(self) -> DataFrame:
        return race_results(
            self.processed(RESULTS),
            self.processed(RACES),
            self.processed(CIRCUITS),
            self.processed(DRIVERS),
            self.processed(CONSTRUCTORS),
        )

    def calculated_race_results(self) -> DataFrame:
        return calculated_race_results(
            self.processed(RESULTS),
            self.processed(DRIVERS),
            self.processed(CONSTRUCTORS),
            self.processed(RACES),
        )
