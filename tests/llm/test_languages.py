"""Language predictions on held-out documents and on odd texts."""

import numpy as np

from fleetpulse.llm import languages as L


def test_held_out_accuracy(spark, sf001):
    found = L.document_languages(spark, sf001).join(spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_texts(spark):
    known = [("aa", "abab baba abba", 1), ("bb", "xyz zyx xzy", 1), (None, "abab", 1), ("cc", None, 1)]
    profiles = L.learn_profiles(spark.createDataFrame(known, "lang string, text string, score int"))
    assert list(profiles) == ["aa", "bb"]
    texts = [None, "", "12 !", "ab", "z", "ABBA " * 5000, "漢字"]
    found = L.predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), profiles)
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (3, 4, 5)] == ["aa", "bb", "aa"] and got[6][0] in profiles
    assert all(0 <= s <= 1 for _, s in got.values())


def test_few_texts_repeated_often_are_learned(spark):
    rows = [("aa", f"abab baba {'ab' * (k % 4)}") for k in range(9000)] + [("bb", f"xyz zyx {k}") for k in range(50)]
    profiles = L.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), 20)
    assert list(profiles) == ["aa", "bb"]


def test_nothing_learned(spark):
    none = L.learn_profiles(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    assert [tuple(r) for r in L.predict_languages(docs, none).collect()] == [(1, "und", 0.0)]
    assert L.predict_languages(docs.limit(0), none).count() == 0


def test_order_of_letters_counts():
    one, other, same = L.text_vectors(["abc abc", "cba cba", "ABC, abc!"], L.Letters())
    assert one @ same > 0.99 and abs(one @ other) < 0.5
