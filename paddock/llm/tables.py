"""Reading the text tables, and keeping slim intermediate results in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paddock.settings import ensure_checkpoint_dir, shared_dir

# A word is a run of anything but ASCII white space (Java and Python regex syntax).
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` kept as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Spark's cleaner removes the files once nothing refers to the DataFrame, when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for output files in the shared folder of the session."""
    return f"{shared_dir(spark)}/{name}-{uuid4().hex}"
