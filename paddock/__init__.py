"""paddock: motor-racing results pipeline on Spark.

Raw race data (circuits, races, teams, drivers, results, pit stops, lap times and
qualifying) arrives as CSV and JSON files. The library loads each file against a
declared schema, cleans it into Parquet with audit columns, registers every layer
as SQL tables, and computes race classifications, season standings and
driver/team dominance rankings with Spark's DataFrame and SQL APIs.

Layout:

- ``paddock.sources``: the eight dataset descriptions, raw readers and Parquet sinks.
- ``paddock.functions``: column expressions shared by the jobs (audit columns,
  name flattening, start-time parsing, scoring).
- ``paddock.operators``: reusable DataFrame operators (skew-safe ranking,
  dominance measures, numeric profiles).
- ``paddock.plans``: the ingestion job, catalog helpers, presentation tables,
  reports and the layer refreshes.
- ``paddock.streaming``: race feeds loaded delivery by delivery.
- ``paddock.jobs``: runnable entry points of the form ``fn(spark, source_dir)``.
- ``paddock.cli``: ``python -m paddock refresh|load-new|report`` for scheduled runs.
"""

__version__ = "0.1.0"
