"""Similar names against a comparison of all pairs, and the reporting model's laws."""

from __future__ import annotations

import random

import pytest

from pitwall.plans.dimensions import DIMENSIONS, write_model
from pitwall.plans.names import own_keys, plain_name, similar_names_job, sought_keys
from pitwall.plans.tables import RacingTables
from pitwall.sources.catalog import Layers

from helpers import data_dir, duck


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def alike(a, b):
    return edits(a, b) <= max(len(a), len(b)) // 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_those_of_all_pairs(spark, folder):
    con = duck(data_dir(folder))
    want = set()
    for kind, sql in (("driver", "select driverId, forename || ' ' || surname from drivers"), ("constructor", "select constructorId, name from constructors")):
        names = dict(con.execute(sql).fetchall())
        plain, root = {i: plain_name(n) for i, n in names.items()}, {i: i for i in names}
        linked = [(a, b) for a in names for b in names if a < b and alike(plain[a], plain[b])]
        for _ in names:
            for a, b in linked:
                root[a] = root[b] = min(root[a], root[b])
        members = list(root.values())
        want |= {(kind, i, r, names[i]) for i, r in root.items() if members.count(r) > 1}
    assert {tuple(r) for r in similar_names_job(spark, data_dir(folder)).collect()} == want and want


def test_alike_names_share_a_key():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choices("abc ", k=rng.randint(0, 40)))
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
        short, long = sorted((a, "".join(b)), key=len)
        if alike(short, long):
            assert set(own_keys(short)) & set(sought_keys(long))


def test_names_are_compared_plainly():
    assert plain_name("  Kimi\tRÄIKKÖNEN ") == "kimi raikkonen" and plain_name("Łukasz") == "łukasz"


def test_every_result_has_one_row_in_each_dimension(spark, odd):
    layers = Layers.fresh(spark, "model-test").create(spark)
    for _ in range(2):
        facts = write_model(RacingTables(spark, odd), layers)
    n = facts.count()
    assert n == duck(odd).execute("select count(distinct resultId) from results").fetchone()[0]
    for name, key in DIMENSIONS.items():
        rows = spark.table(layers.table("presentation", f"dim_{name}"))
        assert facts.join(rows.select(key), key).count() == n and rows.where(f"{key} = -1").count() == 1
    assert facts.select("created_date").distinct().count() == 1 and facts.where("race_id = -1 and race_year is not null").count() == 0
