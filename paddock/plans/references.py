"""References between the processed tables that lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table that holds each id, and the ids that each table refers to.
HOLDERS = {"circuit_id": "circuits", "race_id": "races", "driver_id": "drivers", "constructor_id": "constructors"}
REFERENCES = {
    "races": ("circuit_id",),
    "results": ("race_id", "driver_id", "constructor_id"),
    "lap_times": ("race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id"),
    "qualifying": ("race_id", "driver_id", "constructor_id"),
}


def broken_references(processed: Mapping[str, DataFrame]) -> DataFrame:
    """Ids that rows refer to but no table holds, with the number of such rows.

    ``processed`` maps each dataset's name to its processed table. Every table is read once; its
    references are counted per id before they are compared with the ids that exist. A NULL id is
    no reference.
    """
    used = [
        processed[table].select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_id")) for c in columns])).alias("used"),
        )
        for table, columns in REFERENCES.items()
    ]
    held = [
        processed[table].select(F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        for column, table in HOLDERS.items()
    ]
    counts = (
        reduce(DataFrame.unionAll, used)
        .select("table_name", "used.*")
        .where("missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.join(reduce(DataFrame.unionAll, held), ["column_name", "missing_id"], "left_anti").select(
        "table_name", "column_name", "missing_id", "row_count"
    )
