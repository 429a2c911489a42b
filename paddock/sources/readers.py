"""Raw readers. Schemas are always declared, never inferred.

One reader covers every delivered layout through the dataset descriptions:
CSV with a header (circuits, races), headerless CSV split over many files
(lap_times), JSON Lines with flat or nested objects (constructors, drivers,
results) and multi-line JSON documents, one or many files (pit_stops,
qualifying). ``path`` may be a file, a folder or a glob such as
``.../lap_times_split*.csv``.

Behaviour worth knowing:

- CSV binds columns by position, whatever a header line says.
- A field that does not fit its declared type reads as NULL and the row is kept
  (``PERMISSIVE`` mode); callers may pass ``mode`` or ``nullValue``.
- JSON field names are case-sensitive.
- CSV and JSON Lines files are split across tasks; a multi-line JSON file is read
  whole by one task, so such feeds should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.datasets import Dataset


def read_raw(spark: SparkSession, ds: Dataset, path: str | list[str], **options: str) -> DataFrame:
    """Read a raw dataset in its delivered format with its declared schema."""
    reader = spark.read.schema(ds.raw_schema).options(**ds.read_options).options(**options)
    return reader.format(ds.raw_format).load(path)


def read_raw_parquet(spark: SparkSession, ds: Dataset, path: str) -> DataFrame:
    """Read a raw dataset kept as Parquet under its raw column names (a landing copy).

    The declared schema is applied, so columns come back in declared order and
    with declared types.
    """
    return spark.read.schema(ds.raw_schema).parquet(path).select(*ds.raw_columns)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet dataset; partition folders come back as columns.

    With a schema the partition columns take the declared types instead of the
    inferred ones.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
