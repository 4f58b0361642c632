"""Mixes meet their targets to the word, repeat no word too often and can be rebuilt as text."""

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.source_mixing import block_texts, mixed_sources, permuted, shard_slots, with_targets

TEXTS = {"a": 40, "b": 3, None: 9, "": 1, "z": 20}


def documents(spark):
    rows, n = [], 0
    for source, count in TEXTS.items():
        for i in range(count):
            rows.append((n, source, " ".join(f"w{n}x{k}" for k in range(i * 7 % 50)) if i else None, "kept"))
            n += 1
    return spark.createDataFrame([*rows, (n, "z", "long\tword\n" * 3000, "kept")], "doc_id long, source string, text string, place string")


def test_mix_meets_targets_and_repeats_words_three_times_at_most(spark):
    docs = documents(spark)
    sizes, sources, mix = mixed_sources(docs, F.col("place") % 3 + 1, block=16, shard_blocks=10)
    targets = {r["source"]: (r["size"], r["target"]) for r in sources.collect()}
    size = {r["doc_id"]: r["size"] for r in sizes.collect()}
    assert len(size) == docs.count() and abs(sum(t for _, t in targets.values()) - sum(size.values())) < 1e-6
    source_of = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, words = dict.fromkeys(targets, 0), {}
    for r in mix.collect():
        assert 0 <= r["begin"] < r["end"] <= size[r["doc_id"]] and r["at"] + r["end"] - r["begin"] <= 16
        taken[source_of[r["doc_id"]]] += r["end"] - r["begin"]
        for w in range(r["begin"], r["end"]):
            words[r["doc_id"], w] = words.get((r["doc_id"], w), 0) + 1
    assert max(words.values()) <= 3
    for source, (_, target) in targets.items():
        assert abs(taken[source] - target) <= 0.5


def test_blocks_give_back_the_words_they_took(spark):
    docs = documents(spark)
    _, _, mix = mixed_sources(docs, F.lit(1), block=16, shard_blocks=10)
    texts = {(r["shard"], r["place"]): r["text"].split() for r in block_texts(mix, docs).collect()}
    all_words = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    filled = 0
    for r in mix.collect():
        piece = all_words[r["doc_id"]][r["begin"]:r["end"]]
        assert texts[r["shard"], r["place"]][r["at"]:r["at"] + len(piece)] == piece
        filled += len(piece)
    assert filled == sum(map(len, texts.values())) and max(map(len, texts.values())) == 16
    for shard in {s for s, _ in texts}:
        places = sorted(p for s, p in texts if s == shard)
        assert places == list(range(len(places))) and len(places) <= 10


def test_targets_share_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 890, 1.0)], "source string, size long, weight double")
    assert [r["target"] for r in with_targets(sources).orderBy("source").collect()] == [30.0, 300.0, 670.0]
    assert with_targets(sources.limit(0)).count() == 0


def test_empty_tables_and_texts_without_words(spark):
    docs = documents(spark)
    for rows in (docs.limit(0), docs.where("text is null"), docs.select("doc_id", "source", F.lit(" \n").alias("text"))):
        sizes, _, mix = mixed_sources(rows, F.lit(1))
        assert sizes.count() == rows.count() and mix.count() == 0


def test_permutation_moves_every_index_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        for key in (0, 5):
            moved = permuted(np.arange(size), np.full(size, size), np.full(size, key))
            assert sorted(moved) == list(range(size))
    assert list(permuted(np.arange(1000), np.full(1000, 1000), np.full(1000, 1))) != list(range(1000))


def test_shards_share_every_slot_once():
    slots, ends = np.array([13, 0, 41, 6]), np.array([20, 40, 60])
    seen = [set(), set(), set(), set()]
    for shard in range(3):
        first, count = shard_slots(shard, ends, slots, seed=1)
        assert count.sum() == 20
        for source in range(4):
            new = set(range(first[source], first[source] + count[source]))
            assert not new & seen[source]
            seen[source] |= new
    assert [len(s) for s in seen] == list(slots)
