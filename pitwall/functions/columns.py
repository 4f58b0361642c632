"""Scalar column expressions of the racing pipeline.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so the
expressions stay inside whole-stage code generation and push into scans where
Catalyst can.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import audit_time

# The source files write a missing value as this two-character token.
MISSING_TOKEN = "\\N"

# Race start is the race date and the start time read together in this form.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Lap and qualifying times are written m:ss.mmm (minutes without padding).
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c: str | Column, also_empty: bool = False) -> Column:
    """Text with the missing-value token (and, if asked, the empty string) as NULL.

    Everything else, including case, white space and Unicode, is kept as stored.
    """
    col = F.nullif(_col(c), F.lit(MISSING_TOKEN))
    if also_empty:
        col = F.nullif(col, F.lit(""))
    return col


def display_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, with no trimming; NULL if either part is NULL.

    ``concat`` (not ``concat_ws``) is what gives NULL for a missing part.
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def race_start_timestamp(race_date: str | Column, start_time: str | Column) -> Column:
    """The race date and its ``HH:mm:ss`` start time read together as one timestamp.

    A missing, short or impossible clock time (``14:00``, ``25:10:00``, ``TBC``) gives
    NULL, never midnight and never an error, whatever the session's ANSI setting.
    """
    text = F.concat(F.date_format(_col(race_date), "yyyy-MM-dd"), F.lit(" "), _col(start_time))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT))


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``m:ss.mmm`` lap time; NULL for any other text.

    ``\\N``, the empty string, NULL and malformed values all give NULL.
    """
    t = _col(text)
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1)
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2)
    millis = F.regexp_extract(t, LAP_TIME_PATTERN, 3)
    value = (
        minutes.try_cast("bigint") * 60000
        + seconds.try_cast("bigint") * 1000
        + millis.try_cast("bigint")
    )
    return F.when(t.rlike(LAP_TIME_PATTERN), value.cast("int"))


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """The uniform score of a finishing place: first scores ``cutoff``, place ``cutoff`` scores 1."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def add_audit_column(df: DataFrame, at: datetime | Column | None = None,
                     name: str = "ingestion_date") -> DataFrame:
    """Append the audit timestamp: one value, the run's start time, on every row."""
    return df.withColumn(name, audit_time(at))


def add_lineage_columns(df: DataFrame, source: str, file_date: date | str) -> DataFrame:
    """Append the run's source label and file date as ``file_source`` and ``file_date``."""
    return df.withColumns({
        "file_source": F.lit(source).cast("string"),
        "file_date": F.lit(file_date).cast("date"),
    })
