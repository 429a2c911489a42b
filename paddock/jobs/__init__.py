"""Runnable jobs of the form ``fn(spark, source_dir, **params) -> DataFrame``.

``source_dir`` holds the raw tables as Parquet, one ``<dataset>.parquet`` per
dataset, under the raw column names. Each job reads the tables it needs with
their declared schemas, applies the same processing as the ingestion job (lazily,
so Catalyst pushes filters and column pruning down to the scans), and returns
its result. Jobs that store tables write them under the lake root of
``paddock.settings.lake_root``.

SQL stating a job's expected result, where it can be stated exactly, sits beside the
job as ``<job>.sql`` (DuckDB dialect, over the raw tables as views named after
the datasets).
"""
