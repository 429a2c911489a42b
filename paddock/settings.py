"""Where the library keeps what it writes, and the names of the layer databases."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

RAW_DB = "f1_raw"
PROCESSED_DB = "f1_processed"
PRESENTATION_DB = "f1_presentation"
LAYER_DATABASES = (RAW_DB, PROCESSED_DB, PRESENTATION_DB)

# Session setting naming the root folder of the lake (processed and presentation layers).
LAKE_CONF = "spark.paddock.lake"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it in spark.checkpoint.dir.

    A session that names none is accepted only in local mode, where one machine
    runs everything: it gets a fresh temporary folder as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write to the shared folder named by the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the processed and presentation layers.

    Taken from ``spark.paddock.lake`` when set, else a folder inside the shared
    checkpoint folder. Each source folder gets its own lake, so jobs over
    different inputs never overwrite each other's files.
    """
    base = spark.conf.get(LAKE_CONF, None) or f"{shared_dir(spark)}/paddock-lake"
    base = base.rstrip("/")
    if source_dir is None:
        return base
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}"
