"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pitwall.functions.columns import (
    MISSING_TOKEN,
    add_audit_column,
    add_lineage_columns,
    display_name,
    lap_time_ms,
    position_score,
    race_start_timestamp,
    text_or_null,
)

__all__ = [
    "MISSING_TOKEN",
    "add_audit_column",
    "add_lineage_columns",
    "display_name",
    "lap_time_ms",
    "position_score",
    "race_start_timestamp",
    "text_or_null",
]
