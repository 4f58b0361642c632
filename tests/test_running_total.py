"""The distributed running total equals a plain cumulative sum, also for a group that
spans many partitions.  Rows are made up for the test."""

from __future__ import annotations

import itertools

from pitwall.operators.running import previous_in_order, running_total


def test_running_total_matches_cumulative_sums(spark):
    rows = [("hot", i, float(i % 7) - 2.5) for i in range(1, 2001)]
    rows += [("cold", i, 1.0) for i in (5, 1, 3)]
    rows += [("solo", 1, -4.0)]
    df = spark.createDataFrame(rows, "key STRING, step INT, value DOUBLE")
    got = {(r["key"], r["step"]): r["total"]
           for r in running_total(df, ["key"], ["step"], "value", "total", partitions=8).collect()}
    want = {}
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        acc = 0.0
        for _, step, value in group:
            acc += value
            want[(key, step)] = acc
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_previous_in_order_crosses_blocks_and_gaps(spark):
    # Made-up laps: a long run, gaps, a lap alone in its block and NULL values.
    laps = [("a", n, n % 5 if n % 17 else None) for n in range(1, 300)]
    laps += [("a", 1000, 3), ("a", 5000, 1), ("b", 7, 2), ("b", 9, None), ("b", 64, 4)]
    df = spark.createDataFrame(laps, "key STRING, lap INT, pos INT")
    got = {(r["key"], r["lap"]): r["prev"]
           for r in previous_in_order(df, ["key"], "lap", "pos", "prev", block=16).collect()}
    want = {}
    for key in ("a", "b"):
        seq = sorted((lap, pos) for k, lap, pos in laps if k == key)
        for i, (lap, _) in enumerate(seq):
            want[(key, lap)] = seq[i - 1][1] if i else None
    assert got == want
