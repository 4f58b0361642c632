"""One declarative spec per raw dataset.

A spec holds what ingestion needs to know about a dataset: its raw schema in file
order (columns bind by position in CSV), how its files are laid out, the processed
column list with the expression for each column, and how the processed table is
partitioned.  The same spec feeds ingestion, the raw SQL tables and the streaming
ingest, so the three can never disagree on a type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import display_name, race_start_timestamp, text_or_null

# Marks where the audit column goes in a processed column list.
AUDIT = "ingestion_date"


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _t(name: str, also_empty: bool = False) -> Callable[[], Column]:
    return lambda: text_or_null(name, also_empty=also_empty)


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is read and turned into its processed table."""

    name: str
    raw_schema: str
    csv_path: str
    header: bool
    multiline: bool
    output: tuple[tuple[str, Callable[[], Column] | None], ...]
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    csv_options: dict = field(default_factory=dict)
    #: Text columns whose values hardly repeat; a dictionary of them would only slow the write.
    varied: tuple[str, ...] = ()

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.raw_schema.split(",")]

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.output]

    def project(self, raw: DataFrame, audit: Column, *more: Column) -> DataFrame:
        """The processed rows: one ``select`` of renames, token cleaning and derived columns, and any ``more``."""
        cols = []
        for name, expr in self.output:
            cols.append((audit if expr is None else expr()).alias(name))
        return raw.select(*cols, *more)


CIRCUITS = DatasetSpec(
    name="circuits",
    raw_schema=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    csv_path="circuits.csv",
    header=True,
    multiline=False,
    output=(
        ("circuit_id", _c("circuitId")),
        ("circuit_ref", _t("circuitRef")),
        ("name", _t("name")),
        ("location", _t("location")),
        ("country", _t("country")),
        ("latitude", _c("lat")),
        ("longitude", _c("lng")),
        ("altitude", _c("alt")),
        (AUDIT, None),
    ),
    key=("circuit_id",),
)

RACES = DatasetSpec(
    name="races",
    raw_schema=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    csv_path="races.csv",
    header=True,
    multiline=False,
    output=(
        ("race_id", _c("raceId")),
        ("race_year", _c("year")),
        ("round", _c("round")),
        ("circuit_id", _c("circuitId")),
        ("name", _t("name")),
        (AUDIT, None),
        ("race_timestamp", lambda: race_start_timestamp("date", text_or_null("time"))),
    ),
    partition_by=("race_year",),
    key=("race_id",),
)

CONSTRUCTORS = DatasetSpec(
    name="constructors",
    raw_schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    csv_path="constructors.csv",
    header=True,
    multiline=False,
    output=(
        ("constructor_id", _c("constructorId")),
        ("constructor_ref", _t("constructorRef")),
        ("name", _t("name")),
        ("nationality", _t("nationality")),
        (AUDIT, None),
    ),
    key=("constructor_id",),
)

DRIVERS = DatasetSpec(
    name="drivers",
    raw_schema=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, forename STRING, "
        "surname STRING, dob DATE, nationality STRING, url STRING"
    ),
    csv_path="drivers.csv",
    header=True,
    multiline=False,
    output=(
        ("driver_id", _c("driverId")),
        ("driver_ref", _t("driverRef")),
        ("number", _c("number")),
        ("code", _t("code")),
        ("dob", _c("dob")),
        ("nationality", _t("nationality")),
        ("name", lambda: display_name(text_or_null("forename"), text_or_null("surname"))),
        (AUDIT, None),
    ),
    key=("driver_id",),
)

RESULTS = DatasetSpec(
    name="results",
    raw_schema=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    csv_path="results.csv",
    header=True,
    multiline=False,
    output=(
        ("result_id", _c("resultId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("grid", _c("grid")),
        ("position", _c("position")),
        ("position_text", _t("positionText")),
        ("position_order", _c("positionOrder")),
        ("points", _c("points")),
        ("laps", _c("laps")),
        ("time", _t("time")),
        ("milliseconds", _c("milliseconds")),
        ("fastest_lap", _c("fastestLap")),
        ("rank", _c("rank")),
        ("fastest_lap_time", _t("fastestLapTime")),
        ("fastest_lap_speed", _c("fastestLapSpeed")),
        (AUDIT, None),
    ),
    key=("result_id",),
)

PIT_STOPS = DatasetSpec(
    name="pit_stops",
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    csv_path="pit_stops.csv",
    header=True,
    multiline=True,
    output=(
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("stop", _t("stop")),
        ("lap", _c("lap")),
        ("time", _t("time")),
        ("duration", _t("duration")),
        ("milliseconds", _c("milliseconds")),
        (AUDIT, None),
    ),
    key=("race_id", "driver_id", "stop"),
)

LAP_TIMES = DatasetSpec(
    name="lap_times",
    raw_schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    csv_path="lap_times",
    header=False,
    multiline=False,
    output=(
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("lap", _c("lap")),
        ("position", _c("position")),
        ("time", _t("time")),
        ("milliseconds", _c("milliseconds")),
        (AUDIT, None),
    ),
    key=("race_id", "driver_id", "lap"),
    varied=("time",),
)

QUALIFYING = DatasetSpec(
    name="qualifying",
    raw_schema=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    csv_path="qualifying",
    header=True,
    multiline=True,
    output=(
        ("qualify_id", _c("qualifyId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("position", _c("position")),
        ("q1", _t("q1", also_empty=True)),
        ("q2", _t("q2", also_empty=True)),
        ("q3", _t("q3", also_empty=True)),
        (AUDIT, None),
    ),
    key=("qualify_id",),
)

# The load order of a full ingestion run.
ALL_SPECS: tuple[DatasetSpec, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)

SPECS: dict[str, DatasetSpec] = {s.name: s for s in ALL_SPECS}

# The results change feed: data columns plus version, change time and operation.
RESULT_CHANGES_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, position INT, "
    "positionText STRING, points FLOAT, statusId STRING, version BIGINT, "
    "changed_at TIMESTAMP_NTZ, op STRING"
)


def spec(name: str) -> DatasetSpec:
    return SPECS[name]
