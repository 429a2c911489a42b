"""Race weekends added as they are delivered, without reloading earlier races.

Each of the four race feeds is a stream of files. A run picks up the files that no earlier run
has loaded, drops the rows that an earlier file already brought, and appends the rest to a
Parquet dataset. Three records under the store make this hold across runs and failures:

* the checkpoint lists the files loaded, so each is loaded once;
* the streaming state holds the keys of all stored rows, dealt out by key and kept in RocksDB, so
  a run looks up the keys that arrive and never reads stored rows;
* the log of the Parquet sink names the files of finished batches only, so a batch that was cut
  off and runs again leaves no row twice.

Folder layout under ``store``::

    <store>/<dataset>             the stored rows; read them with :func:`stored_rows`
    <store>/_progress/<dataset>   checkpoint and keys; belongs to the rows, keep both or neither
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.ingest import processed_frame, processed_schema
from paddock.sources.datasets import LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS, Dataset

RACE_FEEDS = (RESULTS, LAP_TIMES, PIT_STOPS, QUALIFYING)

# The keys lie on disk, so their number is not bound by memory. Each batch leaves a version of them;
# a run that continues after a failure needs the last two, while 100, the default, would hold the
# keys many times over.
_KEY_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.minBatchesToRetain": "2",
}

# By default a stream skips files a week older than the newest it has seen. A delivery that comes
# late keeps its old time stamp and must not be skipped.
_ANY_AGE = "36500d"


@contextmanager
def _key_store(spark: SparkSession):
    """Streams started here keep their keys as ``_KEY_STORE`` says."""
    before = {name: spark.conf.get(name, None) for name in _KEY_STORE}
    for name, value in _KEY_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_loading(
    spark: SparkSession,
    ds: Dataset,
    deliveries: str,
    store: str,
    data_source: str = "",
    as_of: datetime | None = None,
    files_per_batch: int | None = None,
    file_format: str | None = None,
) -> StreamingQuery:
    """Start to add what is new in ``deliveries`` (a folder or glob); the query ends once all is stored.

    ``file_format`` is that of the delivered files where it is not the feed's usual one.
    ``files_per_batch`` splits a large backlog, so that a run that is stopped keeps more of it.
    """
    reader = spark.readStream.schema(ds.raw_schema).option("maxFileAge", _ANY_AGE)
    if file_format in (None, ds.raw_format):
        reader = reader.options(**ds.read_options)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.format(file_format or ds.raw_format).load(deliveries)
    new = processed_frame(ds, raw, as_of, data_source).dropDuplicates(list(ds.key))
    with _key_store(spark):
        return (
            new.writeStream.format("parquet")
            .option("path", _rows_path(store, ds))
            .option("checkpointLocation", f"{store.rstrip('/')}/_progress/{ds.name}")
            .trigger(availableNow=True)
            .start()
        )


def refresh(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    store: str,
    data_source: str = "",
    as_of: datetime | None = None,
    **options,
) -> DataFrame:
    """Add what is new in each race feed to ``store`` and return :func:`rows_per_race`.

    ``deliveries`` names the folder or glob of each feed in ``RACE_FEEDS``. All rows of a run carry
    one load time, ``as_of`` or the time it began. A run that finds nothing new changes nothing.
    One that fails or is stopped is continued by the next; two at a time are an error.
    """
    as_of = as_of or datetime.now(timezone.utc)
    queries = []
    try:
        for ds in RACE_FEEDS:
            queries.append(start_loading(spark, ds, deliveries[ds.name], store, data_source, as_of, **options))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return rows_per_race(spark, store)


def _rows_path(store: str, ds: Dataset) -> str:
    return f"{store.rstrip('/')}/{ds.name}"


def stored_rows(spark: SparkSession, ds: Dataset, store: str) -> DataFrame:
    """The rows of one feed that finished batches have stored; none before the first delivery."""
    schema = processed_schema(spark, ds)
    try:
        return spark.read.schema(schema).parquet(_rows_path(store, ds))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rows_per_race(spark: SparkSession, store: str) -> DataFrame:
    """``table_name``, ``race_id`` and ``row_count``: what is stored of each race, unknown ones too."""
    counts = (
        stored_rows(spark, ds, store)
        .groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(ds.name).alias("table_name"), "race_id", "row_count")
        for ds in RACE_FEEDS
    )
    return reduce(DataFrame.unionAll, counts)
