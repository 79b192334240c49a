"""Packing: nothing lost, nothing overlapping, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import packing as P
from fleetpulse.llm.tables import kept


def best_fit_decreasing(sizes, capacity):
    gaps = []
    for size in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - size)
    return len(gaps)


@pytest.mark.parametrize("most, seed", [(100, 1), (60, 2), (7, 3), (1, 4)])
def test_places_are_gapless_and_few(spark, most, seed):
    rnd = random.Random(seed)
    sizes = {i: rnd.randint(1, most) for i in range(300)}
    pieces = kept(spark.createDataFrame(list(sizes.items()), "id long, size long"), "sizes")
    placed = P.place_pieces(pieces, 100).collect()
    assert sorted(r.id for r in placed) == sorted(sizes)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence].append((r.offset, sizes[r.id]))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 100
    assert len(sequences) <= best_fit_decreasing(sizes.values(), 100) * 1.05 + 1


def test_pieces_hold_all_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", "a", "b c " * 7, "one two  three\n" * 4, "x y z " * 40, "a"]
    rows = [(i if i else None, t, 9) for i, t in enumerate(texts)]
    found = P.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), path, 16).collect()
    for doc_id, text, _ in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 16 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
