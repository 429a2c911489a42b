"""Run a job's expected-result SQL in DuckDB and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb

RAW_TABLES = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)


def expected_rows(folder, name: str, replace: dict[str, str] | None = None) -> list[tuple]:
    """Rows of ``paddock/jobs/<name>.sql`` over the raw tables in ``folder``.

    ``replace`` swaps literal text in the SQL, to run it with another parameter value.
    """
    sql = (resources.files("paddock.jobs") / f"{name}.sql").read_text(encoding="utf-8")
    for old, new in (replace or {}).items():
        assert old in sql
        sql = sql.replace(old, new)
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.execute(sql).fetchall()


def _value(v):
    if isinstance(v, float):
        # Sums in another order differ in the last digits, however large they are.
        return None if math.isnan(v) else round(v, 9) if abs(v) < 1000 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as comparable tuples, in a fixed order (floats rounded, timestamps naive)."""
    out = [tuple(_value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))
