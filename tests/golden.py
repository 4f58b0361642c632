"""A small, hand-made season: four drivers, two teams, four races.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pitwall.plans.tables import ingest
from pitwall.sources.specs import SPECS

AT = dt.datetime(2024, 1, 1, 0, 0, 0)

CIRCUITS = [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, 10, "u")]
RACES = [(1, 2010, 1, 1, "First GP", dt.date(2010, 3, 1), "\\N", "u"),
         (2, 2010, 2, 1, "Second GP", dt.date(2010, 4, 1), "14:00:00", "u"),
         (3, 2011, 1, 1, "First GP", dt.date(2011, 3, 1), "14:00:00", "u"),
         (4, 2011, 2, 99, "Lost GP", dt.date(2011, 4, 1), "14:00:00", "u")]
DRIVERS = [(1, "ada", None, "ADA", "Ada", "Stone", dt.date(1990, 1, 1), "Xland", "u"),
           (2, "bo", None, "\\N", "Bo", "Reyes", dt.date(1990, 1, 1), "Xland", "u"),
           (3, "cy", None, "\\N", "Cy", "Müller", dt.date(1990, 1, 1), "Yland", "u"),
           (4, "di", None, "\\N", "Di", "Okoro", dt.date(1990, 1, 1), "Zland", "u")]
TEAMS = [(1, "apex", "Apex", "Xland", "u"), (2, "borealis", "Borealis", "Yland", "u")]
# resultId, raceId, driverId, constructorId, position, points
RESULTS = [(1, 1, 1, 1, 1, 10.0), (2, 1, 2, 2, 2, 6.0), (3, 1, 3, 1, 3, 4.0), (4, 1, 4, 2, None, 0.0),
           (5, 2, 3, 2, 1, 10.0), (6, 2, 2, 2, 3, 4.0), (7, 2, 4, 2, 11, 0.0), (8, 2, 1, 1, None, 0.0),
           (9, 3, 1, 1, 1, 12.5), (10, 3, 2, 2, 10, 0.5), (11, 4, 2, 2, 1, 25.0), (12, 3, 99, 1, 2, 9.0)]


def _results_rows():
    out = []
    for rid, race, drv, team, pos, pts in RESULTS:
        text = str(pos) if pos is not None else "R"
        out.append((rid, race, drv, team, 5, 1, pos, text, pos or 20, pts, 50, "\\N", None, None,
                    None, "\\N", None, "1"))
    return out


def golden_tables(spark: SparkSession) -> dict:
    raw = {
        "circuits": CIRCUITS, "races": RACES, "drivers": DRIVERS, "constructors": TEAMS,
        "results": _results_rows(),
    }
    return {name: ingest(spark.createDataFrame(rows, SPECS[name].raw_schema), SPECS[name], AT)
            for name, rows in raw.items()}
