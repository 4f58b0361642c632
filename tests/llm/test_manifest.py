"""The Merkle manifest equals a plain fold over sorted rows, and proofs catch any change."""

import hashlib

from pyspark.sql import functions as F

from pitwall.llm.manifest import folded, leaf_hash, merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected_root(rows):
    """The root over (source, id, hash) rows, sorted in memory."""
    groups = {}
    for source, row_id, leaf in rows:
        groups.setdefault(source, []).append((row_id is not None, row_id or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: fold([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    return subroots, fold([subroots[s] for s in order])


def test_roots_and_proofs_equal_a_plain_fold(spark):
    ids = [*range(-70, 700, 3), 5_000_000_000, 1 << 62, -(1 << 62), 2, 2, 2, None]
    rows = [(i, ["web", "", None, "é", "Z"][n % 5] if n > 250 else "web", f"text {n % 7}", "kept") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("text")))
    found = merkle_manifest(leaves).withColumn("again", folded(F.col("leaf"), F.col("path"))).withColumn(
        "altered", folded(leaf_hash(F.col("doc_id"), F.lit("other")), F.col("path"))).collect()
    subroots, root = expected_root([(r["source"], r["doc_id"], r["leaf"]) for r in found])
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["again"]) == (subroots[r["source"]], root, root)
        assert r["altered"] != root


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, leaf string")
    row = merkle_manifest(one).first()
    assert row["subroot"] == row["root"] == "a" and row["path"] == []
    assert merkle_manifest(one.limit(0)).count() == 0


def test_leaf_hash_tells_null_from_text(spark):
    rows = spark.createDataFrame([("a", None), ("a", "-"), ("a", ""), ("", "a"), ("é", None)], "x string, y string")
    hashes = [r[0] for r in rows.select(leaf_hash(F.col("x"), F.col("y"))).collect()]
    assert len(set(hashes)) == 5 and hashes[4] == digest("2:é", "-")
