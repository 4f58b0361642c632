"""Packing gives back every text with the least padding; sharding is exact and uniform."""

import itertools
import math

import numpy as np

from pitwall.llm.length_buckets import bucket_lengths, packed_batches
from pitwall.llm.uniform_shards import hypergeometric, partition_counts, split_counts, uniform_shards


def test_bucket_lengths_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([50, 3, 7, 1, 20, 2])

    def padding(chosen):
        return sum(n * (min(c for c in chosen if c >= length) - length) for length, n in zip(lengths, counts))

    for k in (1, 2, 3, 6, 9):
        best = min(padding((*inner, 30)) for inner in itertools.combinations(lengths[:-1], min(k, 6) - 1))
        assert padding(bucket_lengths(lengths, counts, k)) == best
    assert bucket_lengths(np.array([]), np.array([]), 4) == []


def test_packed_pieces_give_back_all_texts(spark):
    texts = ["é" * 700, "short", "short", None, "", "x" * 10_001, "mid " * 90]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packed_batches(docs, max_length=1000, batch_tokens=2000, buckets=3).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(bytes(r["tokens"]) for r in pieces).decode() == (text or "")
    batches = {}
    for r in rows:
        assert r["length"] == len(r["tokens"]) <= r["bucket"]
        batches.setdefault((r["bucket"], r["part"], r["batch"]), []).append(r["place"])
    for (bucket, _, _), places in batches.items():
        assert sorted(places) == list(range(len(places))) and bucket * len(places) <= 2000
    assert packed_batches(docs.where("doc_id in (3, 4)")).count() == 0
    assert {r["place"] for r in packed_batches(docs, max_length=1000, batch_tokens=10).where("bucket > 5").collect()} == {0}


def test_shards_are_exact_and_keep_every_row(spark):
    rows = spark.range(0, 1003, numPartitions=7).selectExpr("id", "if(id % 5 = 0, null, 'a') as text", "9 as slot")
    out = uniform_shards(rows.unionAll(rows.limit(10)), 8).collect()
    assert len(out) == 1013 and {r["id"] for r in out} == set(range(1003))
    for shard in range(8):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(1013 // 8 + (shard < 1013 % 8)))
    assert uniform_shards(rows.limit(0), 8).count() == 0


def test_communication_matrix_adds_up():
    sizes, room = np.array([5, 0, 17, 40, 3]), np.array([20, 20, 25])
    matrix = np.array([partition_counts(p, np.cumsum(sizes), room, seed=3) for p in range(5)])
    assert (matrix.sum(axis=0) == room).all() and (matrix.sum(axis=1) == sizes).all()
    large = np.array([3_000_000_000, 1_000_000_001])
    assert split_counts(large, 1_234_567_891, np.random.default_rng(0)).sum() == 1_234_567_891


def test_split_follows_the_hypergeometric_distribution():
    for good, bad, taken in ((5, 7, 4), (1, 30, 30), (40, 3, 41), (200, 300, 250), (0, 4, 2)):
        numbers, shares = hypergeometric(good, bad, taken)
        exact = {k: math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken)
                 for k in range(max(0, taken - bad), min(good, taken) + 1)}
        got = dict(zip(numbers.tolist(), shares))
        assert all(abs(got.get(k, 0.0) - p) < 1e-12 for k, p in exact.items()) and set(got) <= set(exact)
    numbers, shares = hypergeometric(20_000_000_000, 10_000_000_000, 15_000_000_000)
    mean = (numbers * shares).sum()
    assert abs(mean - 1e10) < 1 and abs(((numbers - mean) ** 2 * shares).sum() / (15e9 * 2 / 3 / 3 / 2) - 1) < 1e-6


def test_every_shard_is_equally_likely(spark):
    rows = spark.range(0, 40, numPartitions=4)
    first = [next(r["shard"] for r in uniform_shards(rows, 4, seed).collect() if r["id"] == 0) for seed in range(24)]
    assert len(set(first)) >= 3
