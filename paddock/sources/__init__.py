"""Dataset descriptions, raw readers and Parquet sinks."""

from paddock.sources.datasets import (
    CIRCUITS,
    CONSTRUCTORS,
    DATASETS,
    DRIVERS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    Dataset,
    dataset,
)
from paddock.sources.readers import read_parquet, read_raw, read_raw_parquet
from paddock.sources.writers import write_parquet

__all__ = [
    "CIRCUITS",
    "CONSTRUCTORS",
    "DATASETS",
    "DRIVERS",
    "LAP_TIMES",
    "PIT_STOPS",
    "QUALIFYING",
    "RACES",
    "RESULTS",
    "Dataset",
    "dataset",
    "read_parquet",
    "read_raw",
    "read_raw_parquet",
    "write_parquet",
]
