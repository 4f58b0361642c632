"""Ingestion: schemas, row counts, audit time, CSV layouts and the CSV edge cases.

CSV files here are written by the tests; their rows are made up or copied from the
delivered tables.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pitwall.plans.tables import RacingTables
from pitwall.sources import files
from pitwall.sources.catalog import Layers
from pitwall.sources.specs import ALL_SPECS, SPECS

from helpers import bag

EXPECTED_TYPES = {
    "circuits": "circuit_id:bigint,circuit_ref:string,name:string,location:string,country:string,latitude:double,longitude:double,altitude:int,ingestion_date:timestamp",
    "races": "race_id:bigint,race_year:int,round:int,circuit_id:bigint,name:string,ingestion_date:timestamp,race_timestamp:timestamp",
    "constructors": "constructor_id:bigint,constructor_ref:string,name:string,nationality:string,ingestion_date:timestamp",
    "drivers": "driver_id:bigint,driver_ref:string,number:int,code:string,dob:date,nationality:string,name:string,ingestion_date:timestamp",
    "results": "result_id:bigint,race_id:bigint,driver_id:bigint,constructor_id:bigint,number:int,grid:int,position:int,position_text:string,position_order:int,points:float,laps:int,time:string,milliseconds:int,fastest_lap:int,rank:int,fastest_lap_time:string,fastest_lap_speed:float,ingestion_date:timestamp",
    "pit_stops": "race_id:bigint,driver_id:bigint,stop:string,lap:int,time:string,duration:string,milliseconds:int,ingestion_date:timestamp",
    "lap_times": "race_id:bigint,driver_id:bigint,lap:int,position:int,time:string,milliseconds:int,ingestion_date:timestamp",
    "qualifying": "qualify_id:bigint,race_id:bigint,driver_id:bigint,constructor_id:bigint,number:int,position:int,q1:string,q2:string,q3:string,ingestion_date:timestamp",
}


def _types(df):
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", [s.name for s in ALL_SPECS])
def test_processed_schema_and_counts(spark, odd, name):
    t = RacingTables(spark, odd)
    df = t.processed(name)
    assert _types(df) == EXPECTED_TYPES[name]
    assert df.count() == t.raw(name).count()
    assert df.select("ingestion_date").distinct().count() == 1


@pytest.mark.parametrize("name", [s.name for s in ALL_SPECS])
def test_csv_layout_round_trip_equals_parquet_ingest(spark, odd, tmp_folder, name):
    spec = SPECS[name]
    raw = RacingTables(spark, odd).raw(name)
    files.write_csv(raw.repartition(3), f"{tmp_folder}/{spec.csv_path}", header=spec.header)
    via_csv = RacingTables(spark, tmp_folder, fmt="csv").processed(name).drop("ingestion_date")
    direct = RacingTables(spark, odd).processed(name).drop("ingestion_date")
    assert bag(via_csv.collect()) == bag(direct.collect())


CIRCUITS_CSV = (
    # Made-up circuits covering the awkward CSV cases.
    'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
    '1,"one","Ring ""Old""\nLoop","Town, North","Land",1.5,2.5,\\N,u1\n'
    '2,two,Müller Park,\\N,Land,1,2,-7,u2\n'
    '3,three,Short Row\n'
    '4,four,Long Row,T,L,1,2,3,u4,extra\n'
    ',five,No Id,T,L,1,2,0,u5\n'
    '6,six,Bad Alt,T,L,1,2,0.5,u6\n'
)


def test_csv_edge_cases(spark, tmp_folder):
    path = os.path.join(tmp_folder, "circuits.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CIRCUITS_CSV)
    raw = files.csv_scan(spark, path, SPECS["circuits"].raw_schema, header=True, multiline=True)
    rows = {r["circuitRef"]: r for r in raw.collect()}
    assert len(rows) == 6
    assert rows["one"]["name"] == 'Ring "Old"\nLoop'
    assert rows["one"]["location"] == "Town, North" and rows["one"]["alt"] is None
    assert rows["two"]["location"] is None and rows["two"]["alt"] == -7 and rows["two"]["name"] == "Müller Park"
    assert rows["three"]["location"] is None and rows["three"]["url"] is None
    assert rows["four"]["url"] == "u4"
    assert rows["five"]["circuitId"] is None
    assert rows["six"]["alt"] is None
    untyped = files.csv_scan_untyped(spark, path)
    assert untyped.schema.simpleString().count("string") == 9
    assert {r["circuitRef"]: r["location"] for r in untyped.collect()}["two"] == "\\N"


def test_headerless_folder_keeps_every_row(spark, tmp_folder):
    folder = os.path.join(tmp_folder, "lap_times")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as fh:
            fh.write(f"{i},30,1,1,\"1:01.000\",61000\n{i},30,2,1,\"1:02.000\",62000\n")
    df = RacingTables(spark, tmp_folder, fmt="csv").lap_times()
    assert df.count() == 6


def test_create_table_as_select_replaces_on_rerun(spark, tiny):
    from pitwall.plans import marts

    lay = Layers.fresh(spark, "test-ctas").create(spark)
    t = RacingTables(spark, tiny)
    first = marts.scored_results_table(spark, t, lay).collect()
    second = marts.scored_results_table(spark, t, lay).collect()
    assert bag(first) == bag(second) and len(first) > 0


def test_describe_database_reports_its_location(spark):
    from pitwall.sources.catalog import describe_database

    lay = Layers.fresh(spark, "test-describe-db").create(spark)
    info = {r[0]: r[1] for r in describe_database(spark, lay.processed).collect()}
    assert info["Namespace Name"] == lay.processed
    assert info["Location"].rstrip("/").endswith("processed")
