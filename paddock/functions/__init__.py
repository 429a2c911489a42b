"""Column expressions and audit columns shared by the jobs."""

from paddock.functions.audit import load_time_column, stamp_ingestion_date, tag_data_source
from paddock.functions.columns import calculated_points, full_name, is_win, start_timestamp

__all__ = [
    "calculated_points",
    "full_name",
    "is_win",
    "load_time_column",
    "stamp_ingestion_date",
    "start_timestamp",
    "tag_data_source",
]
