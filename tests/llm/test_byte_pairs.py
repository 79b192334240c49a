"""Byte-level BPE against the ``tiktoken`` library, and round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import byte_pairs as B

# Invented texts with unusual spacing, scripts, marks and control strings.
TEXTS = [
    None, "", " ", "\n\n", "a  b\n\n c ", "tab\tand  \tmore ", "x \n y　 z", "it's WE'LL 12345 don't", "<|endoftext|>",
    "字。 Рус à è s", "\U0001f600‍\U0001f600 ​", "a\x00b \x1c\n c", "aaaa" * 500, "=" * 3001, "the",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=B.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_pieces(path, library):
    draw = random.Random(5)
    for letters in ("a", "ab", "eTaoin shrdlu", "šä字x"):
        text = "".join(draw.choices(letters.replace(" ", ""), k=20_000))
        assert B.byte_pairs(path).encode(text) == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'setha1. ́"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_any_text(path, library, text):
    pairs = B.byte_pairs(path)
    ids = pairs.encode(text)
    assert ids == library.encode_ordinary(text)
    assert pairs.decode(ids) == text.encode()


def test_merges_in_the_order_of_ranks():
    """A merge can make a pair whose rank is lower than its own, and equal pairs merge from the left."""
    tokens = [b"a", b"b", b"c", b"abc", b"aa", b"bc", b"ab"]
    pairs = B.BytePairs({t: r for r, t in enumerate(tokens)})
    assert [tokens[i] for i in pairs.merged(b"abcaaa")] == [b"abc", b"aa", b"a"]
    assert pairs.merged(b"") == [] and not pairs.queue.top


def test_documents(spark, path, library):
    rows = [(None if i == 3 else i % 12, t, "x") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = B.decode_documents(B.encode_documents(docs, path), path).collect()
    wanted = [(d, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for d, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r[0], bytes(r[1]), bytes(r[2])) for r in found), key=key) == sorted(wanted, key=key)


def test_all_documents(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text").collect()}
    found = B.document_token_digests(spark, odd).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert B.decode_documents(B.encode_documents(docs, path), path).count() == 0
