"""Benchmark matches against a direct comparison of all word windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fleetpulse.llm import decontamination as D


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, length=10):
    out = {}
    for i, text in docs:
        own, hit, names = words(text), set(), set()
        for name, phrase in items:
            w = words(phrase)
            k = min(length, len(w))
            for s in range(len(w) - k + 1) if w else ():
                for p in range(len(own) - k + 1):
                    if own[p : p + k] == w[s : s + k]:
                        hit.update(range(p, p + k))
                        names.add(str(name))
        out[i] = (len(own), sorted(hit), sorted(names))
    return out


def made_up_tables(seed=3):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "the", "B1", "é", "zu", "of", "x9", "And"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([14, 11, 10, 9, 3, 1, 25])]
    items += [(7, None), (8, ""), (9, "!!"), (10, items[0][1])]
    docs = []
    for i in range(60):
        parts = [word() for _ in range(rnd.randint(0, 60))]
        if i % 3 == 0:
            own = items[rnd.randrange(7)][1].upper().split(" ")
            start = rnd.randrange(len(own))
            parts[5:5] = own[start : start + 12]
        docs.append((i, rnd.choice([" ", "-", "\n"]).join(parts)))
    return docs + [(100, None), (101, ""), (102, "...")], items


@pytest.mark.parametrize("block", [8_000_000, 100])
def test_matches_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(D, "PHRASE_BLOCK_CHARS", block)
    monkeypatch.setattr(D, "_PLACES_AT_ONCE", 50)
    docs, items = made_up_tables()
    found = D.benchmark_matches(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string").repartition(4),
        spark.createDataFrame(items, "item_id int, text string"),
    )
    got = {
        r.doc_id: (r.n_words, sorted({k for s in r.spans for k in range(s.start, s.end)}), r["items"])
        for r in found.collect()
    }
    assert got == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in D.benchmark_matches(docs, none).collect()] == [(1, 2, [], [], [])]
    assert D.benchmark_matches(docs.limit(0), none).count() == 0


def test_changed_copies(spark, scratch_dir):
    item = [f"w{i}" for i in range(19)]
    changed = lambda n, i: " ".join([f"x{k}" for k in range(30)] + item[:i] + ["new"] + item[i + 1 : n] + ["y"] * 9)
    docs = [(1, changed(19, 9)), (2, " ".join(item[:8])), (3, " ".join(f"{w} a b c d e" for w in item))]
    docs += [(10 + i, changed(10, i).replace("w", "v")) for i in range(10)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:10]).replace("w", "v"))], "item_id int, text string")
    found = {r.doc_id: r for r in D.benchmark_matches(docs, benchmark).collect()}
    assert not any(r["items"] for r in found.values())
    assert [tuple(m)[:3] for m in found[1].near] == [("7", 18, 19)] and found[2].near == found[3].near == []
    benchmark.write.parquet(scratch_dir + "/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.decontamination(spark, docs, scratch_dir).collect()} == {2, 3}


def test_common_phrases_are_no_match(spark, scratch_dir):
    item = "Which of the following is the capital city of France"
    texts = {
        1: "They ask which of the following is the best way home", 2: "So, which of the following is the capital town of France?",
        3: item, 4: None, 5: "Which of the following is the", 6: "The capital of the country is a city",
    }
    docs = [(k, t) for k, t in texts.items()] + [(None, f"x {item} y"), (None, "nothing"), (3, "another text")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    found = corpus_pipeline.decontamination(spark, docs, scratch_dir)
    assert found.columns == docs.columns
    left = {(r.doc_id, r.text) for r in found.collect()}
    assert left == {(k, texts[k]) for k in (1, 4, 5, 6)} | {(None, "nothing"), (3, "another text")}


def test_near_places():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["big red old car far away red", "car red x x x big"]})
    index = next(D._read(next(D._postings(iter([texts])))))
    phrase = D.phrases_of([("q", "red car")], 10)[0]
    at, number = D.near_places(index, phrase, 2)
    rarest = D.phrases_of([("q", "car")], 10)[0]
    assert sorted(at.tolist()) == sorted(D.phrase_places(index, rarest)[0].tolist()) == [3, 7]
    assert number.tolist() == [0, 0]
    assert np.array_equal(D.near_places(index, phrase, 1)[0], [7])
