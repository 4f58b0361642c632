"""Near copies, shared passages and benchmark passages against brute force over small texts."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from pitwall.llm.benchmark_overlap import benchmark_overlaps, find_pieces, index_pieces, without_benchmark
from pitwall.llm.near_copies import _signatures, chained, near_copies, prefix_keys, signature, sketch, without_near_copies
from pitwall.llm.repeated_passages import _extend, _retain, _with_shared, repeated_passages
from pitwall.llm.wordhash import shingles, words
from pitwall.operators.links import connected

SCHEMA = "doc_id long, text string, text_id string, root string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(6)]
    passage = prose(rng, 60)
    near = [edited(rng, base[0], k) for k in (1, 2, 2, 3, 4, 6)]
    return [*base, *near, base[1], base[1].upper(), f"{prose(rng, 40)}\n{passage} {prose(rng, 9)}", f"{prose(rng, 7)} {passage}",
            None, "", " \n", "one two", "one two", prose(rng, 20_000), " ".join(["again"] * 200)]


def grams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies_find_every_link(spark, texts):
    distinct = sorted({t or "" for t in texts})
    links = dict.fromkeys(distinct, 0)
    root = {t: t for t in distinct}
    for a, b in itertools.combinations(distinct, 2):
        x, y = grams(a, 5), grams(b, 5)
        if x and y and len(x & y) / len(x | y) >= 0.8:
            links[a] += 1
            links[b] += 1
            old, new = root[a], root[b]
            root = {t: new if r == old else r for t, r in root.items()}
    rows = {r["doc_id"]: r for r in near_copies(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["n_links"] for i in range(len(texts))] == [links[t or ""] for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert (rows[i]["class_id"] == rows[j]["class_id"]) == (root[texts[i] or ""] == root[texts[j] or ""])


def test_texts_are_signed_together_as_one_by_one():
    rng = random.Random(4)
    made = pd.DataFrame({"text_id": range(450), "text": [prose(rng, rng.randint(0, 12)) for _ in range(450)]})
    want = {i: signature(shingles(text, 5), 4, 20) for i, text in enumerate(made["text"]) if text}
    assert 400 < len(want) < 450
    tables = list(_signatures(5, 4, 20)([made, made.iloc[:0], pd.DataFrame({"text_id": [7], "text": [" - "]})]))
    assert len(tables) < 6
    signed = pd.concat(tables)
    assert signed["text_id"].tolist() == list(want)
    for text_id, keys, bits in signed.itertuples(index=False):
        assert keys.tolist() == prefix_keys(want[text_id]).tolist() and bits.tolist() == sketch(want[text_id].ravel()).tolist()
    assert prefix_keys(np.stack(list(want.values()))).shape == (len(want), 4)


@pytest.mark.parametrize("kinds", [3, 12])
def test_a_prefix_shared_by_chance_does_not_chain_texts(spark, kinds):
    rng = np.random.default_rng(kinds)
    rows = []
    for kind in range(kinds):
        base = rng.integers(0, 1 << 32, 192, np.uint32)
        for _ in range(8):
            least = np.where(rng.random(192) < 0.1, rng.integers(0, 1 << 32, 192, np.uint32), base)
            rows.append((int(rng.integers(1 << 40)) * 100 + kind, [7], sketch(least).tolist()))
    signatures = spark.createDataFrame(rows, "text_id long, keys array<long>, sketch array<long>")
    root = {r["id"]: r["root"] for r in connected(chained(signatures, 0.8, 192)).collect()}
    assert set(root) == {text_id for text_id, *_ in rows}
    groups = [{root[i] for i in root if i % 100 == kind} for kind in range(kinds)]
    assert all(len(g) == 1 for g in groups)
    # Three kinds are told apart; whatever is left after that stays together, so that nothing is lost.
    assert len(set.union(*groups)) == min(kinds, 4)


def test_one_of_each_class_stays(spark, texts):
    docs = frame(spark, texts)
    classes = {r["class_id"] for r in near_copies(docs).collect()}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(classes)
    assert without_near_copies(docs.unionAll(docs)).count() == len(classes)


def test_shared_passages_match_brute_force(spark, texts):
    held = {}
    for i, text in enumerate(texts):
        for gram in grams(text, 50):
            if len(gram) == 50:
                held.setdefault(gram, set()).add(i)
    want = set()
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        want |= {(i, k) for at in range(len(words) - 49) if len(held[tuple(words[at:at + 50])]) > 1 for k in range(at, at + 50)}
    got = set()
    for r in repeated_passages(frame(spark, texts)).collect():
        text = texts[r["doc_id"]]
        first = len(text[:r["start"]].split())
        got |= {(r["doc_id"], k) for k in range(first, first + len(text[r["start"]:r["end"]].split()))}
    assert got == want and want


def test_heads_are_listed_once_a_text_and_runs_come_in_large_tables():
    """A head that only one text repeats leads nowhere, and a table for every short text would cost more than its rows."""
    rng = random.Random(8)
    part = prose(rng, 60)
    made = pd.DataFrame({"text_id": range(40), "text": [f"{part} {prose(rng, 30)} {part}" for _ in range(40)]})
    heads, = _retain(50, 8)([made])
    assert list(heads["text_id"]) == list(range(40)) and all(len(set(h)) == len(h) for h in heads["heads"])
    tables = list(_extend(50, 8)([made.assign(heads=heads["heads"], documents=3)]))
    assert len(tables) == 1
    runs = tables[0].groupby(["text_id", "run"])["documents"].agg(["sum", "size"])
    assert len(tables[0]) == 40 * (150 - 49) and (runs["sum"] == 3).all() and (runs["size"] == 2).sum() == 40 * 11


def test_words_are_hashed_alike_wherever_they_stand():
    rng = random.Random(2)
    some = ["a", "straße", "2024", "word\U0001F600", "x" * 40_000, "é"]
    want = {word: int(words(word)[0][0]) for word in some}
    assert len(set(want.values())) == len(some)
    text = rng.choices(some[:4], k=9000) + some[4:] + some
    hashes, starts, ends = words(", ".join(text).upper().replace("STRASSE", "STRAßE"))
    assert [want[word] for word in text] == hashes.tolist()
    assert (ends - starts).tolist() == [len(word) for word in text]


def test_rows_of_common_and_rare_runs_are_looked_up_together(spark, tmp_path, capsys):
    """One made-up run has most rows, many have two each and many stand alone; the rows are read once for all of them."""
    made = spark.range(6000).selectExpr("xxhash64(id) AS text_id", "if(id < 4000, -1L, if(id < 5000, id div 2, id)) AS run")
    made.write.parquet(f"{tmp_path}/runs")
    runs = spark.read.parquet(f"{tmp_path}/runs")
    runs.groupBy("run").count().withColumnRenamed("count", "n").where("n > 1").write.parquet(f"{tmp_path}/shared")
    found = _with_shared(runs, spark.read.parquet(f"{tmp_path}/shared"), "run")
    assert found.columns == runs.columns
    want = made.where("run < 2500")
    assert found.count() == want.count() == 5000 and found.exceptAll(want).count() == 0
    capsys.readouterr()
    found.explain()
    assert sum("FileScan" in line and "text_id" in line for line in capsys.readouterr().out.splitlines()) == 1


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(9)
    items = [prose(rng, 30) for _ in range(5)]
    letters = list(items[1])
    for i in range(10, len(letters), 25):
        letters[i] = "z"
    docs = [prose(rng, 50) + ". " + items[0].upper().replace(" ", ",  ") + " " + prose(rng, 5), "".join(letters), prose(rng, 400), None, "",
            prose(rng, 30_000) + " " + items[2]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (0, items[0])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_overlaps(frame(spark, docs), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (5, 2)}
    assert found[0, 0]["edits"] == 0 and found[1, 1]["edits"] > 0
    at = found[5, 2]
    assert docs[5][at["start"]:at["end"]] == items[2]
    kept = without_benchmark(frame(spark, docs), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_quotes_from_anywhere_in_a_benchmark_item_are_found():
    rng = random.Random(3)
    item = prose(rng, 60)
    index = index_pieces([(7, item)])
    letters = item.replace(" ", "")
    for size in (60, 80, 100):
        for start in range(len(letters) - size + 1):
            before, quote = prose(rng, 20) + " ", letters[start:start + size]
            (item_id, first, end, _), = find_pieces(before + quote + " " + prose(rng, 20), index)
            assert item_id == 7 and first <= len(before) + 6 and end >= len(before) + size - 6
    assert find_pieces(prose(rng, 3000), index) == []


def test_empty_tables(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_copies(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert benchmark_overlaps(frame(spark, ["some text"]), items).count() == 0


def least_edits(piece, text):
    """The edits that turn a piece into its best match anywhere in a text, by full alignment."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(piece, 1):
        diagonal, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            diagonal, row[j] = row[j], min(diagonal + (letter != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_benchmark_search_equals_full_alignment():
    rng = np.random.default_rng(11)
    letters = list("abcdefghijklmnop")
    items = [(i, "".join(rng.choice(letters, int(rng.integers(25, 140))))) for i in range(12)]
    index = index_pieces(items)
    hits = 0
    for _ in range(60):
        body = list(items[rng.integers(len(items))][1])
        for _ in range(rng.integers(0, 12)):
            at, kind = rng.integers(len(body)), rng.integers(3)
            body[at:at + (kind != 0)] = [] if kind == 1 else [rng.choice(letters)]
        cut = rng.integers(0, max(1, len(body) - 60))
        text = "".join([*rng.choice(letters, 30), *body[cut:], *rng.choice(letters, 30)])
        want = set()
        for p in range(index.items.size):
            piece = "".join(chr(c) for c in index.letters[index.starts[p]:index.starts[p] + index.sizes[p]])
            if least_edits(piece, text) <= index.budgets[p]:
                want.add(int(index.items[p]))
        assert {item for item, *_ in find_pieces(text, index)} == want
        hits += len(want)
    assert 20 < hits < 70


def test_short_benchmark_items_match_word_by_word(spark):
    benchmark = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "Paris"), (3, ""), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(0, "so WHAT is 2+2, then"), (1, "what is 2 and 2"), (2, "Paris is large"), (3, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 1, 3, 14), (2, 2, 0, 5)}
    assert {r["doc_id"] for r in without_benchmark(docs, benchmark).collect()} == {1, 2, 3}
