"""Column expressions the jobs share. All are built-in Spark expressions (JVM-side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start time of a race as delivered: a date plus a 24-hour clock time, read as UTC wall-clock.
START_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def full_name(struct_col: str = "name") -> Column:
    """'forename surname' from a name struct, each part exactly as stored.

    NULL when the struct, the forename or the surname is NULL (``concat`` semantics).
    """
    return F.concat(F.col(f"{struct_col}.forename"), F.lit(" "), F.col(f"{struct_col}.surname"))


def start_timestamp(date_col: str, time_col: str) -> Column:
    """Merge a date and an ``HH:mm:ss`` text into one timestamp, read as UTC.

    Text that is no valid clock time (``\\N``, ``TBC``, ``25:00:00``) or a NULL part
    gives NULL instead of failing the job. The zone is part of the parsed text, so
    the result does not depend on the session time zone.
    """
    text = F.concat(F.col(date_col), F.lit(" "), F.col(time_col), F.lit(" UTC"))
    return F.try_to_timestamp(text, F.lit(START_TIME_FORMAT + " VV"))


def calculated_points(position_col: str = "position") -> Column:
    """Dominance score of a top-ten finish: 11 - position (10 for a win, 1 for tenth)."""
    return F.lit(11) - F.col(position_col)


def is_win(position_col: str = "position") -> Column:
    """TRUE for a win, NULL otherwise, so ``count`` counts wins only."""
    return F.when(F.col(position_col) == 1, F.lit(True))
