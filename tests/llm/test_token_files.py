"""Exact round trips through the id coding and the files, and ids against plain encoding."""

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm import token_files as T
from fleetpulse.llm import tokens

# Invented texts with unusual spacing, marks and control strings.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a  b\n\n c ", "tab\tand  \tmore", "a\u00a0 b", "x\x1cy !\x1c!", "\u00c9cole e\u0301 \u0301x",
    "<|endoftext|> it's WE'LL 12345", "a\r\nb", "\u03a3\u0391\u03a3 \U0001f600\u200d\U0001f600 \u200b z", "word " * 3000, "\u0085 \u2028 q",
    "a<|startoftext|>b <|endoftext|>\n<|endoftext|>\u3000 x", "\u5b57\u3002 \u0420 \u00e0 \u00e8 s",
]


@functools.cache
def plain_tokenizer(path):
    return Tokenizer.from_file(path)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=900))
def test_ids_round_trip(ids):
    words, first = T.encode_ids(np.array(ids, np.uint64))
    assert T.decode_ids(words).tolist() == ids
    for block, start in enumerate(first.tolist()):
        end = int(first[block + 1]) if block + 1 < len(first) else len(words)
        assert T.decode_ids(words[start:end]).tolist() == ids[block * T.BLOCK_IDS : (block + 1) * T.BLOCK_IDS]


@pytest.mark.parametrize("control_strings", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_gives_the_tokenizers_ids(name, control_strings):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = not control_strings
    encoder = tokens.encoder(path, control_strings)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], [None], []):
        found = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aZ1 \n\t.,;:!?'-|<>", "'s", "\u00e9", "e\u0301", "\u0338", "\u00a0", "\u3000", "\u5b57", "<|endoftext|>"])).map("".join), max_size=4))
def test_any_mix_of_marks_and_spaces_gives_the_tokenizers_ids(texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        found = [ids.tolist() for ids in tokens.encoder(path).encode(pa.array(texts, pa.string()))]
        assert found == [ids.ids for ids in plain_tokenizer(path).encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_follows_it():
    asked = []

    def encode_words(words):
        asked.extend(words)
        return tokens.flattened([[len(word)] for word in words])

    encoder = tokens.WordEncoder(encode_words)
    ids = [own.tolist() for own in encoder.encode(pa.array([" one, one. one; one", " \u00e9t\u00e9 one \u00e9t\u00e9 one!"]))]
    assert sorted(asked) == sorted([" one", ",", ".", ";", " \u00e9t\u00e9", "!"])
    assert ids == [[4, 1, 4, 1, 4, 1, 4], [4, 4, 4, 4, 1]]


def test_files_round_trip(spark, scratch_dir, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    folder = scratch_dir + "/tokens"
    manifest = T.write_token_files(docs, folder, path)
    found = [tuple(r) for r in T.read_token_files(manifest, folder).orderBy("doc_id").collect()]
    wanted, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == wanted
    assert not os.path.exists(folder + "/_staging")


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = scratch_dir + "/none"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert T.read_token_files(T.write_token_files(docs, folder, path), folder).count() == 0
