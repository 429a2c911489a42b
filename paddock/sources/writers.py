"""Parquet sinks. Every write replaces the whole dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir

FILES_PER_VALUE = 8

# A partition value with more rows than this is split over several tasks.
ROWS_PER_FILE = 100_000


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Replace the Parquet dataset at ``path``, optionally one folder per partition value.

    Overwrite is static: folders of values the new data lacks are removed too, so
    a rerun (also after an interrupted run) leaves exactly one run's rows.

    A partitioned write first deals the rows out by the partition columns, so each value
    lands in one file. With ``cluster_by`` (a row key) a value of more than
    ``ROWS_PER_FILE`` rows is split over up to ``FILES_PER_VALUE`` tasks. To count them, the
    rows are stored in the shared folder first; ``df`` is evaluated once.
    """
    parts = list(partition_by)
    if parts:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = _split_large(df, tasks, parts, cluster_by) if cluster_by else df.repartition(tasks, *parts)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def _split_large(df: DataFrame, tasks: int, parts: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``parts``, and values with many rows by ``cluster_by`` too."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    value = F.struct(*parts)
    large = (
        df.groupBy(value.alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > ROWS_PER_FILE)
    )
    piece = F.when(F.col("_rows").isNotNull(), F.pmod(F.xxhash64(*cluster_by), F.lit(FILES_PER_VALUE)))
    return (
        df.join(F.broadcast(large), value.eqNullSafe(F.col("_value")), "left")
        .repartition(tasks, *parts, F.coalesce(piece, F.lit(0)))
        .select(*df.columns)
    )
