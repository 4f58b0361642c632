"""Reporting tables and dominance ranks on the hand-made golden season."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.plans import analysis, marts

from golden import golden_tables


def _rr(spark):
    t = golden_tables(spark)
    return t, marts.race_results(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"])


def test_race_results_drop_orphans_and_keep_null_positions(spark):
    t, rr = _rr(spark)
    assert rr.count() == 10
    assert rr.where(F.col("position").isNull()).count() == 2
    assert rr.where(F.col("race_date").isNull()).count() == 4  # race 1 has no start time
    assert rr.select("created_date").distinct().count() == 1


def test_driver_standings(spark):
    _, rr = _rr(spark)
    got = {tuple(r) for r in marts.driver_standings(rr)
           .select("race_year", "driver_name", "team", "total_points", "wins", "rank").collect()}
    assert got == {
        (2010, "Ada Stone", "Apex", 10.0, 1, 1), (2010, "Cy Müller", "Borealis", 10.0, 1, 1),
        (2010, "Bo Reyes", "Borealis", 10.0, 0, 3), (2010, "Cy Müller", "Apex", 4.0, 0, 4),
        (2010, "Di Okoro", "Borealis", 0.0, 0, 5), (2011, "Ada Stone", "Apex", 12.5, 1, 1),
        (2011, "Bo Reyes", "Borealis", 0.5, 0, 2),
    }


def test_constructor_standings(spark):
    _, rr = _rr(spark)
    got = {tuple(r) for r in marts.constructor_standings(rr).collect()}
    assert got == {(2010, "Borealis", 20.0, 1, 1), (2010, "Apex", 14.0, 1, 2),
                   (2011, "Apex", 12.5, 1, 1), (2011, "Borealis", 0.5, 0, 2)}


def test_scored_results_keep_unknown_circuit(spark):
    t = golden_tables(spark)
    scored = marts.calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"])
    assert scored.count() == 8
    assert scored.where(F.col("calculated_points") == 10).count() == 4


def test_ranked_drivers_follow_the_minimum(spark):
    t = golden_tables(spark)
    scored = marts.calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"])
    ranked = analysis.ranked(analysis.dominance(scored, "driver_name", 2, sort=False), "driver_rank")
    got = sorted(tuple(r) for r in ranked.collect())
    assert got == [("Ada Stone", 2, 20, 10.0, 1), ("Bo Reyes", 4, 28, 7.0, 3), ("Cy Müller", 2, 18, 9.0, 2)]
    only = analysis.ranked(analysis.dominance(scored, "driver_name", 3, sort=False), "driver_rank")
    assert [tuple(r) for r in only.collect()] == [("Bo Reyes", 4, 28, 7.0, 1)]


def test_dominance_and_trend_are_ordered(spark):
    t = golden_tables(spark)
    scored = marts.calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"])
    avgs = [r["avg_points"] for r in analysis.dominance(scored, "driver_name", 1).collect()]
    assert avgs == sorted(avgs, reverse=True)
    trend = [(r["race_year"], r["avg_points"]) for r in analysis.trend(scored, "driver_name", 1, 2).collect()]
    assert trend == sorted(trend, key=lambda x: (x[0], -x[1]))


def test_race_classification_is_by_points_descending(spark):
    _, rr = _rr(spark)
    got = [r["points"] for r in marts.race_classification(rr, 2010, "First GP").collect()]
    assert got == sorted(got, reverse=True) and len(got) == 4
    assert marts.race_classification(rr, 2010, "first gp").count() == 0
