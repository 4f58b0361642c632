"""Change-feed operators against a brute-force model on random small feeds.

The feeds are made up for the test: a handful of result ids, versions, upserts and
deletes, with identical copies of some rows.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators import changes as ch
from pitwall.plans import incremental

COLUMNS = ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, "
           "position_text STRING, points FLOAT, status_id STRING, version BIGINT, "
           "changed_at TIMESTAMP_NTZ, op STRING")
DATA = ch.RESULT_DATA_COLUMNS
T0 = dt.datetime(2010, 1, 3, 22, 0, 0)


@st.composite
def feeds(draw):
    rows = {}
    for rid in range(1, draw(st.integers(1, 6)) + 1):
        for version in sorted(draw(st.sets(st.integers(1, 8), min_size=1, max_size=5))):
            op = draw(st.sampled_from(["upsert", "upsert", "delete"]))
            pos = draw(st.one_of(st.none(), st.integers(1, 3)))
            data = (None, None, None, None, None, None, None) if op == "delete" else (
                10 + rid % 2, rid, 1, pos, str(pos) if pos else "R", float(draw(st.integers(0, 3))), "1")
            rows[(rid, version)] = (rid, *data, version,
                                    T0 + dt.timedelta(days=7 * version, hours=draw(st.integers(0, 5))), op)
    out = list(rows.values())
    copies = draw(st.lists(st.sampled_from(out), max_size=3))
    return out + copies


def model_snapshot(rows, version):
    latest = {}
    for r in rows:
        if r[8] <= version and (r[0] not in latest or r[8] > latest[r[0]][8]):
            latest[r[0]] = r
    return {rid: r[1:8] for rid, r in latest.items() if r[10] == "upsert"}


def as_map(df):
    return {r["result_id"]: tuple(r[c] for c in DATA) for r in df.collect()}


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feeds(), version=st.integers(0, 8))
def test_snapshot_rollback_and_retention_match_the_model(spark, rows, version):
    feed = spark.createDataFrame(rows, COLUMNS)
    assert as_map(ch.snapshot_as_of(feed, version)) == model_snapshot(rows, version)
    now, then = model_snapshot(rows, 99), model_snapshot(rows, version)
    restored = dict(now)
    for r in ch.rollback_changes(feed, version).collect():
        if r["op"] == "delete":
            restored.pop(r["result_id"])
        else:
            restored[r["result_id"]] = tuple(r[c] for c in DATA)
    assert restored == then
    kept = [tuple(r) for r in ch.history_retention(feed, version).collect()]
    for later in range(version, 9):
        assert model_snapshot(kept, later) == model_snapshot(rows, later)


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feeds())
def test_apply_changes_equals_latest_snapshot_over_a_base(spark, rows):
    feed = spark.createDataFrame(rows, COLUMNS)
    # A base holding ids 1 and 7: id 7 has no changes and must stay as it is.
    base = spark.createDataFrame(
        [(1, 10, 1, 1, 2, "2", 1.0, None), (7, 11, 7, 1, 1, "1", 3.0, None)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, "
        "position_text STRING, points FLOAT, last_version BIGINT")
    got = {r["result_id"]: (r["position"], r["points"], r["last_version"])
           for r in incremental.apply_changes(base, feed).collect()}
    latest = {}
    for r in rows:
        if r[0] not in latest or r[8] > latest[r[0]][8]:
            latest[r[0]] = r
    want = {7: (1, 3.0, None)}
    for rid, r in latest.items():
        if r[10] == "upsert":
            want[rid] = (r[4], r[6], r[8])
    assert got == want
