"""Byte-level BPE from a table of merge ranks: whole texts to token ids, and ids back to bytes.

A split pattern cuts a text into pieces, and in each piece the neighbours whose joined bytes have the
lowest rank are merged, the first such pair first, until no pair has a rank. Finding that pair by looking
at all of them again takes the square of the piece's length. Here every pair waits in the bucket of its
rank, and three levels of bits say which buckets hold any, so that a few find-first-set steps give the next
merge. A merge changes two pairs; their old entries stay where they are and are skipped when they come
up. A piece of a million characters thus takes hardly more for each of them than a short word.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import table
from fleetpulse.llm.tokens import WordEncoder, flattened
from fleetpulse.llm.wordhash import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The public split pattern of the vocabulary. No piece reaches across the start of a run of white space."""

KEPT_WORDS = 1_000_000
KEPT_PIECES = 1 << 18
KEPT_LETTERS = 32
"""Words and pieces whose ids a worker remembers, and the longest piece."""


class RankQueue:
    """Places waiting by rank; the lowest rank comes first, and its lowest place."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        heappush(bucket, place)

    def pop(self) -> tuple[int, int]:
        a = (self.top & -self.top).bit_length() - 1
        bits = self.middle[a]
        b = a << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[b]
        rank = b << 6 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        place = heappop(bucket)
        if not bucket:
            self.low[b] &= bits - 1
            if not self.low[b]:
                self.middle[a] &= self.middle[a] - 1
                if not self.middle[a]:
                    self.top &= self.top - 1
        return rank, place


class BytePairs:
    """Encodes and decodes with a table of ``ranks``, which holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.recent = functools.lru_cache(KEPT_PIECES)(lambda piece: self.merged(piece.encode()))

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        ranks, queue, size = self.ranks, self.queue, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        push, pop = queue.push, queue.pop
        after, before = list(range(1, size + 2)), list(range(-1, size))
        wanted = [-1] * size
        for place in range(size - 1):
            rank = ranks.get(piece[place : place + 2])
            if rank is not None:
                wanted[place] = rank
                push(rank, place)
        while queue.top:
            rank, place = pop()
            if wanted[place] != rank:
                continue
            gone = after[place]
            end = after[gone]
            after[place], wanted[gone], wanted[place] = end, -1, -1
            if end < size:
                before[end] = place
                rank = ranks.get(piece[place : after[end]])
                if rank is not None:
                    wanted[place] = rank
                    push(rank, place)
            prior = before[place]
            if prior >= 0:
                rank = ranks.get(piece[prior:end])
                wanted[prior] = -1 if rank is None else rank
                if rank is not None:
                    push(rank, prior)
        ids, place = [], 0
        while place < size:
            ids.append(ranks[piece[place : after[place]]])
            place = after[place]
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(text):
            ids += self.recent(piece) if len(piece) <= KEPT_LETTERS else self.merged(piece.encode())
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@functools.cache
def byte_pairs(path: str) -> BytePairs:
    """The worker's own encoder for a file of ranks: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@functools.cache
def _word_encoder(path: str) -> WordEncoder:
    encode = byte_pairs(path).encode
    return WordEncoder(lambda words: flattened([encode(word) for word in words]), kept_words=KEPT_WORDS)


def _encoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoder = _word_encoder(ranks)
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            ids = [own.astype("<u4").tobytes() for own in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.binary())], names=["doc_id", "ids"]
            )


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    decode = byte_pairs(ranks).decode
    for batch in batches:
        texts = [decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the token ids of the whole text, as little-endian
    unsigned 32-bit integers.

    ``ranks`` is the path of the file of ranks. A null or empty text has no ids. Every row gives one row, also
    if its ``doc_id`` is null or repeated. Other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(lambda rows: _encoded(rows, ranks), f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Return the rows of :func:`encode_documents` with ``decoded``, the bytes that the ids stand for."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda rows: _decoded(rows, ranks), f"doc_id {kind}, ids binary, decoded binary"
    )


def recode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """:func:`encode_documents` and :func:`decode_documents` in one pass by the same workers, to check a
    vocabulary on a corpus."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda rows: _decoded(_encoded(rows, ranks), ranks), f"doc_id {kind}, ids binary, decoded binary"
    )


def document_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and report digests of the ids and of the decoded bytes.
    ``tokenizers`` is the folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return recode_documents(table(spark, folder, "documents"), path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
