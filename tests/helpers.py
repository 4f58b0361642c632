"""Test data folders and comparison helpers for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

DATASETS = ["circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops",
            "lap_times", "result_changes"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in DATASETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset, with floats rounded so sums in another order still match."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql, ignore=()):
    """The Spark result equals the DuckDB result as a multiset, with the same column names."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    assert [c for c in df.columns if c not in ignore] == [cols[i] for i in keep]
    got = df.select(*[c for c in df.columns if c not in ignore]).collect()
    want = [tuple(r[i] for i in keep) for r in expected]
    g, w = bag(got), bag(want)
    assert g == w, f"{len(got)} vs {len(want)} rows; missing {list((w - g).elements())[:3]}; extra {list((g - w).elements())[:3]}"
