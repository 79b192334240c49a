"""Alignment of tokenizers against a plain loop over tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm import alignment as A

# Invented texts with unusual spacing, scripts, marks and control strings.
TEXTS = [
    None, "", " ", "a ", "\n\n", "  a  b\n\n c  ", "tab\tand  \tmore", "x  y　 z", "it's WE'LL 12345 don't", "<|endoftext|></s><0x41>",
    "字。 Рус à é s", "\U0001f600‍\U0001f600 ​", "a\x00b \x1c\n c", "aaaa" * 300, "▁ marked▁text", "the same", "the same",
]


def expected(texts, a_model, b_model):
    """One row for each text: numbers of tokens, groups and links, best links, sum of counts, groups as text."""
    letters = A._byte_letters()
    names = {i: n for n, i in a_model.get_vocab().items()}
    a_bytes = lambda i: bytes(letters[c] for c in names[i])

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        own, groups, linked = " " + (text or ""), [], []
        a = a_model.encode(own, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(map(a_bytes, a)) != own.encode() or b"".join(map(b_bytes, b)) != own.encode():
            a, b = [], []
        a_at = b_at = 0
        left, right = ([], [])
        rest = iter(b)
        for i in a:
            a_at += len(a_bytes(i))
            left.append(i)
            while b_at < a_at:
                right.append(next(rest))
                b_at += len(b_bytes(right[-1]))
            if a_at == b_at:
                linked.append((i, right[-1]))
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        rows.append((len(a), len(b), len(groups), len(linked), ";".join(groups)))
        links.append(linked)
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*r[:4], sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), r[4]) for r, own in zip(rows, links)]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def models(paths):
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=paths[1])


def test_pieces_never_reach_across_a_space(models):
    names = [models[1].id_to_piece(k) for k in range(models[1].get_piece_size())]
    assert not [n for n in names if "▁" in n.lstrip("▁")]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=30), st.lists(st.integers(1, 4), max_size=30))
def test_groups_and_links(a, b):
    total = max(sum(a), sum(b))
    a, b = ([*x, total - sum(x)] if sum(x) < total else x for x in (a, b))
    found = A.align(np.array(a, np.int64), np.array(b, np.int64))
    both = sorted(set(np.cumsum(a).tolist()) & set(np.cumsum(b).tolist())) if total else []
    assert np.cumsum(a)[found.a_upto - 1].tolist() == np.cumsum(b)[found.b_upto - 1].tolist() == both
    assert found.links.T.tolist() == [[i - 1, j - 1] for i, j in zip(found.a_upto.tolist(), found.b_upto.tolist())]


def digests(rows):
    return sorted((*r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "") for r in rows)


def test_documents(spark, scratch_dir, paths, models):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "the same", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    docs.write.parquet(scratch_dir + "/documents.parquet")
    found = A.document_alignments(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(len(TEXTS)))
    assert sorted(tuple(r[1:]) for r in found) == digests(expected([r[1] for r in rows], *models))


def test_all_documents(spark, odd, models):
    texts = [r.text for r in spark.read.parquet(odd + "/documents.parquet").select("text").collect()]
    assert sorted(tuple(r[1:]) for r in A.document_alignments(spark, odd).collect()) == digests(expected(texts, *models))


def test_words_before_marks_are_not_encoded_again(paths):
    own = A.byte_vocabulary(paths[0]).encoder
    ids = [x.tolist() for x in own.encode(pa.array([" zebrafinch, zebrafinch. zebrafinch", " zebrafinch"]))]
    assert [word for word in own.places if "zebrafinch" in word] == [" zebrafinch"]
    assert len(ids[0]) == 3 * len(ids[1]) + 2


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(scratch_dir + "/documents.parquet")
    assert A.document_alignments(spark, scratch_dir).count() == 0
