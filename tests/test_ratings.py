"""Ratings lie within half a percent of direct solutions of the same problems."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.plans.ratings import car_strengths_job, driver_strengths, driver_strengths_job

from helpers import data_dir, duck

PAIRS = """
with finishes as (select raceId, constructorId, driverId, min(position) p from results
                  where constructorId is not null and position is not null group by all)
select a.driverId, b.driverId, count(*) from finishes a join finishes b using (raceId, constructorId) join races using (raceId)
where a.p < b.p group by all"""
FINISHES = """
select driverId, year, constructorId, ln(position) from (
  select distinct resultId, raceId, driverId, constructorId, position from results where constructorId is not null and position > 0)
join races using (raceId)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_strengths_solve_the_problem(spark, folder):
    rows = duck(data_dir(folder)).execute(PAIRS).fetchall()
    ids = sorted({d for a, b, _ in rows for d in (a, b)})
    at = {d: i for i, d in enumerate(ids)}
    wins = np.zeros((len(ids), len(ids)))
    for a, b, n in rows:
        wins[at[a], at[b]] += n
    rating = np.zeros(len(ids))
    for _ in range(100):
        lost = 1 / (1 + np.exp(rating[:, None] - rating[None, :]))
        slope = rating - (wins * lost).sum(axis=1) + (wins * lost).sum(axis=0)
        bend = (wins + wins.T) * lost * (1 - lost)
        rating -= np.linalg.solve(np.diag(1 + bend.sum(axis=1)) - bend, slope)
    got = {r["driver_id"]: r for r in driver_strengths_job(spark, data_dir(folder)).collect()}
    assert sorted(got) == ids
    for d in ids:
        assert got[d]["strength"] == pytest.approx(np.exp(rating[at[d]]), rel=0.002)
        assert got[d]["comparisons"] == wins[at[d]].sum() + wins[:, at[d]].sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_car_strengths_solve_the_problem(spark, folder):
    rows = duck(data_dir(folder)).execute(FINISHES).fetchall()
    drivers = {d: i for i, d in enumerate(sorted({r[0] for r in rows}))}
    cars = {c: i + len(drivers) for i, c in enumerate(sorted({r[1:3] for r in rows}))}
    x = np.zeros((len(rows), len(drivers) + len(cars) + 1))
    for i, (driver, year, team, _) in enumerate(rows):
        x[i, [drivers[driver], cars[year, team]]], x[i, -1] = -1, 1
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 0
    best = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[3] for r in rows]))
    got = {(r["race_year"], r["constructor_id"]): r for r in car_strengths_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(cars)
    for car, i in cars.items():
        assert got[car]["strength"] == pytest.approx(np.exp(best[i]), rel=0.002)
    assert sum(r["results"] for r in got.values()) == len(rows)


def test_no_comparisons_give_no_ratings(spark):
    results = spark.createDataFrame([], "race_id long, constructor_id long, driver_id long, position int")
    races = spark.createDataFrame([], "race_id long, race_year int")
    assert driver_strengths(results, races).count() == 0
