"""Alignment of two tokenizers: which tokens of one cover which tokens of the other, in every text.

Both tokenizers cut the same bytes, so their tokens are intervals. Sorted by start, they fall into groups
wherever an interval starts at or after the end of all earlier ones: there both tokenizers have a border.
Inside a group, tokens that overlap are linked if they end together.

How often two ids are linked in the whole corpus says how well they match. Links are counted for each slice
of texts first, so that only a slice's different id pairs are shuffled, and come back with their counts.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm.tables import kept, table
from fleetpulse.llm.tokens import WordEncoder, encoder, flattened
from fleetpulse.llm.wordhash import text_slices

SPACE_MARK = "▁"
SLICE_BYTES = 1 << 18
BATCH_ROWS = 1000
"""Rows taken up, and bytes of text aligned at once, about; a longer text stands alone."""
KEPT_WORDS = 400_000
"""Words that a worker keeps for each tokenizer."""


class Vocabulary(NamedTuple):
    """An encoder, and the bytes that each of its ids stands for."""

    encoder: WordEncoder
    tokens: list[bytes]
    sizes: np.ndarray


class Alignment(NamedTuple):
    """Groups of aligned tokens. Group ``k`` holds the tokens of each side up to ``a_upto[k]`` and
    ``b_upto[k]``; ``links`` are pairs of places, one row for each side."""

    a_upto: np.ndarray
    b_upto: np.ndarray
    links: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin characters for
    themselves, and the characters from 256 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _vocabulary(own: WordEncoder, tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(own, tokens, np.array([len(t) for t in tokens], np.int64))


@functools.cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file of the ``tokenizers`` library."""
    letters, names = _byte_letters(), Tokenizer.from_file(path).get_vocab()
    tokens = [b""] * (max(names.values()) + 1)
    for name, place in names.items():
        tokens[place] = bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode()
    return _vocabulary(encoder(path, control_strings=False, kept_words=KEPT_WORDS), tokens)


@functools.cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A model file of the ``sentencepiece`` library whose pieces hold spaces at their start only. It puts a
    space before every text, which the texts given to the encoder already have."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace(SPACE_MARK, " ").encode()
        for name in names
    ]
    space = [model.piece_to_id(SPACE_MARK)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([ids or space for ids in model.encode([word[1:] for word in words], num_threads=1)])

    return _vocabulary(WordEncoder(encode, begins=b" ", joined=b" ", marks=False, kept_words=KEPT_WORDS), tokens)


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align two rows of tokens, given by their sizes in bytes, which cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    starts, ends = np.concatenate([a_ends - a_sizes, b_ends - b_sizes]), np.concatenate([a_ends, b_ends])
    from_b = np.arange(len(ends)) >= len(a_ends)
    order = np.lexsort((from_b, starts))
    starts, from_b, reach = starts[order], from_b[order], np.maximum.accumulate(ends[order])
    last = np.append(starts[1:] >= reach[:-1], True)[: len(ends)]
    b_upto = np.cumsum(from_b)[last]
    a_upto = np.flatnonzero(last) + 1 - b_upto
    # Each token of A meets the tokens of B from the one that holds its first byte to the one with its last.
    first, final = np.searchsorted(b_ends, a_ends - a_sizes, "right"), np.searchsorted(b_ends, a_ends, "left")
    many = final - first + 1
    a = np.repeat(np.arange(len(a_ends)), many)
    b = np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    together = a_ends[a] == b_ends[b]
    return Alignment(a_upto, b_upto, np.stack([a[together], b[together]]))


def group_texts(a: np.ndarray, b: np.ndarray, found: Alignment, rows: np.ndarray) -> list[str]:
    """Write the groups of each text as ``a1,a2|b1;a3|b2,b3``, in ids. ``rows`` holds the number of groups
    up to the end of each text."""
    sizes = np.diff(found.a_upto, prepend=0), np.diff(found.b_upto, prepend=0)
    at = np.concatenate([np.repeat(2 * np.arange(len(sizes[0])), sizes[0]), np.repeat(2 * np.arange(len(sizes[1])) + 1, sizes[1])])
    order = np.argsort(at, kind="stable")
    mark = np.zeros(len(at), np.int64)
    mark[found.a_upto + np.append(0, found.b_upto)[:-1] - 1] = 1
    mark[found.a_upto + found.b_upto - 1] = 2
    names = _numbers(int(max(a.max(initial=0), b.max(initial=0))))
    parts = list(map(names.__getitem__, (np.concatenate([a, b]).astype(np.int64)[order] * 3 + mark).tolist()))
    ends = np.append(0, found.a_upto + found.b_upto)[rows]
    return ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends)]


@functools.cache
def _numbers(most: int) -> list[str]:
    """All ids with each of the marks that may follow them."""
    return [f"{number}{mark}" for number in range(most + 1) for mark in ",|;"]


_ALIGNED = """slice long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    linked struct<sizes:array<long>,pairs:array<struct<pair:long,links:long>>,places:binary>"""


def _align_slices(bytes_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_side, second_side = byte_vocabulary(bytes_path), piece_vocabulary(pieces_path)
        for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, len(whole), BATCH_ROWS)):
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                spaced = [f" {text}" for text in texts.to_pylist()]
                ids = [list(side.encoder.encode(pa.array(spaced, pa.large_string()))) for side in (first_side, second_side)]
                for k, text in enumerate(spaced):
                    whole = text.encode()
                    for own, side in zip(ids, (first_side, second_side)):
                        if len(whole) == 1 or b"".join(map(side.tokens.__getitem__, own[k].tolist())) != whole:
                            ids[0][k] = ids[1][k] = own[k][:0]
                            break
                yield _slice_rows(batch.column(0).slice(first, len(texts)).to_pylist(), *ids, first_side.sizes, second_side.sizes)

    return run


def _place_type(pairs: int) -> str:
    return "<u2" if pairs <= 1 << 16 else "<u4"


def _slice_rows(doc_ids: list[int | None], a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray) -> pa.RecordBatch:
    """Align a slice of texts as if they were one: both tokenizers have a border where a text ends."""
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    found = align(a_sizes[a], b_sizes[b])
    n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    groups_upto = np.searchsorted(found.a_upto, np.cumsum(n_a), "right")
    links_upto = np.searchsorted(found.links[0], np.cumsum(n_a), "left")
    pairs = a[found.links[0]].astype(np.int64) << 32 | b[found.links[1]]
    different, places, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    n_links = np.diff(links_upto, prepend=0)
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    linked = pa.StructArray.from_arrays(
        [
            whole(pa.array(n_links)),
            whole(pa.StructArray.from_arrays([pa.array(different), pa.array(counts)], ["pair", "links"])),
            pa.array([places.astype(_place_type(len(different))).tobytes()], pa.binary()),
        ],
        ["sizes", "pairs", "places"],
    )
    rows = len(doc_ids)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([uuid.uuid4().int >> 65] * rows), pa.array(np.arange(rows, dtype=np.int32)), pa.array(doc_ids, pa.int64()),
            pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups_upto, prepend=0)), pa.array(n_links),
            pa.array(group_texts(a, b, found, groups_upto), pa.string()),
            pa.concat_arrays([linked, pa.nulls(rows - 1, linked.type)]),
        ],
        names=["slice", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "linked"],
    )


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of every whole text, with a space before it, and store the result.

    Each text has a row with its ``slice`` of the corpus and ``place`` there, ``doc_id``, its number of tokens of
    both tokenizers, groups and links, and ``groups`` (see :func:`group_texts`). The first row of a slice also
    holds all that is ``linked`` in it: the ``sizes`` of its texts in links, the different ``pairs`` of linked
    ids, as ``a << 32 | b``, with their number, and the place in ``pairs`` of every link. A text that is null or empty,
    or that a tokenizer doesn't give back byte by byte, has no tokens. Ids may be null or repeated; other
    columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept(texts.mapInArrow(_align_slices(byte_tokenizer, piece_model), _ALIGNED), "aligned-texts", compression="zstd")


def linked_ids(aligned: DataFrame) -> DataFrame:
    """How often ids are linked in the whole corpus: ``pair, links, best``, the last true for the most
    frequent partners of an id of the second tokenizer."""
    pairs = aligned.select(F.inline("linked.pairs")).groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = kept(pairs, "linked-ids").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # A row for each id of a vocabulary, however large the corpus is.
    most = F.broadcast(pairs.groupBy("b").agg(F.max("links").alias("most")))
    return pairs.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, sizes, links, counts in (row for batch in batches for row in zip(*batch.columns)):
        place, total, best = (counts.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        order = np.argsort(place)
        places = np.frombuffer(links.as_buffer(), _place_type(len(order)))
        sizes = sizes.values.to_numpy()
        ends = np.cumsum(sizes)
        sums = [np.append(0, np.cumsum(x[order][places], dtype=np.int64)) for x in (best, total)]
        n_best, count_sum = (pa.array(s[ends] - s[ends - sizes]) for s in sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name.as_py()] * len(sizes)), pa.array(np.arange(len(sizes), dtype=np.int32)), n_best, count_sum],
            names=["slice", "place", "n_best", "count_sum"],
        )


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each text with links, by ``slice`` and ``place`` in it: ``n_best``, its links with a best partner,
    and ``count_sum``, the corpus-wide numbers of all its links added up."""
    pairs = aligned.select("slice", F.posexplode("linked.pairs").alias("place", "own")).select("slice", "place", "own.pair")
    counts = pairs.join(linked_ids(aligned), "pair").groupBy("slice").agg(F.collect_list(F.struct("place", "links", "best")).alias("counts"))
    rows = aligned.where("place = 0").select("slice", "linked.sizes", "linked.places").join(counts, "slice")
    return rows.select("slice", "sizes", "places", "counts").mapInArrow(_sum_links, "slice long, place int, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents. ``tokenizers`` is the folder of tokenizer
    files, by default the one that ``TOKENIZER_DIR`` names."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    texts = aligned.drop("linked").withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    none = F.lit(0).cast("long")
    return texts.join(link_counts(aligned), ["slice", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
