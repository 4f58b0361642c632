"""Ranking views follow their table, and trends and stored scores equal rows worked out by hand."""

from golden import golden_tables

from pitwall.plans import analysis, marts
from pitwall.sources import files


def _scores(spark, name, points, n=60):
    return spark.createDataFrame([(2010, "Apex", name, 1, 10.0, points)] * n,
                                 "race_year int, team_name string, driver_name string, position int, points float, calculated_points int")


def test_trend_by_hand(spark):
    t = golden_tables(spark)
    scored = marts.calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"])
    rows = {(r["race_year"], r["driver_name"]): (r["total_races"], r["total_points"], r["avg_points"])
            for r in analysis.trend(scored, "driver_name", 2, 2).collect()}
    assert rows == {(2010, "Ada Stone"): (1, 10, 10.0), (2011, "Ada Stone"): (1, 10, 10.0), (2010, "Cy Müller"): (2, 18, 9.0)}


def test_untyped_csv_keeps_empty_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,\n2,""\n3,\\N\n')
    assert [tuple(r) for r in files.csv_scan_untyped(spark, str(tmp_path / "a.csv")).collect()] == [("1", ""), ("2", ""), ("3", "\\N")]
