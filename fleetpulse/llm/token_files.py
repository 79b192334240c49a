"""Token ids of a corpus in compact binary files, coded with Simple-8b.

A 64-bit word holds as many consecutive ids as fit when each gets the same number of bits; its top
four bits, the selector, say how many. Ids are coded in blocks of fixed length, and the word at which
each block begins is stored, so that blocks can be coded and decoded side by side.

A file is a run of sections, each holding whole documents. All integers are little-endian:

    8 bytes   b"S8BTOKEN"
    4 x u64   documents, ids, blocks, words
    i64 each  document ids
    u64 each  ids of each document
    u64 each  first word of each block
    u64 each  words
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm import filesets
from fleetpulse.llm.tables import table
from fleetpulse.llm.tokens import encoder
from fleetpulse.session import shared_scratch

MAGIC = b"S8BTOKEN"
BLOCK_IDS = 256
SECTION_IDS = 1 << 20
FILE_IDS = 1 << 28
END_ID = 2

# Ids in a word and bits for each, by selector. A word with selector 0 holds no id: its other bits
# are an escape, the part beyond 60 bits of the id in the next word.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
_PAYLOAD = np.uint64((1 << 60) - 1)


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code 64-bit unsigned ids. Returns the words and the first word of each block."""
    ids = ids.astype(np.uint64)
    n, blocks = len(ids), -(-len(ids) // BLOCK_IDS)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    room = np.minimum(BLOCK_IDS - np.arange(n) % BLOCK_IDS, n - np.arange(n)).astype(np.int16)
    selector = np.full(n, len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, 0, -1):
        count, narrow = int(COUNTS[s]), ids < np.uint64(1 << int(BITS[s]))
        if n < count:
            break
        fits = room[: n - count + 1] >= count
        for k in range(count):
            fits &= narrow[k : n - count + 1 + k]
        np.copyto(selector[: n - count + 1], s, where=fits)
    # All blocks advance together, a word at a time.
    step = COUNTS[selector]
    at = np.arange(blocks) * BLOCK_IDS
    end = np.minimum(at + BLOCK_IDS, n)
    begins = np.zeros(n, bool)
    while len(at):
        begins[at] = True
        at = at + step[at]
        going = at < end
        at, end = at[going], end[going]
    at = np.flatnonzero(begins)
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        rows = np.flatnonzero(chosen == s)
        for k in range(int(COUNTS[s])):
            words[rows] |= (ids[at[rows] + k] & _PAYLOAD) << np.uint64(k * int(BITS[s]))
    first = np.searchsorted(at, np.arange(blocks) * BLOCK_IDS)
    far = np.flatnonzero(ids[at] >> np.uint64(60))
    if len(far):
        words = np.insert(words, far, ids[at[far]] >> np.uint64(60))
        first = first + np.searchsorted(far, first)
    return words, first.astype(np.uint64)


def decode_ids(words: np.ndarray) -> np.ndarray:
    """The ids of any run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[selector]
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(selector).tolist():
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(int(COUNTS[s])):
            out[ends[rows] - sizes[rows] + k] = (words[rows] >> np.uint64(k * int(BITS[s]))) & mask
    escapes = np.flatnonzero(selector == 0)
    out[ends[escapes]] |= words[escapes] << np.uint64(60)
    return out


def write_section(stream, doc_ids: list[int], documents: list[np.ndarray]) -> int:
    ids = np.concatenate(documents)
    words, first = encode_ids(ids)
    stream.write(MAGIC + struct.pack("<4Q", len(doc_ids), len(ids), len(first), len(words)))
    stream.write(np.array(doc_ids, "<i8").tobytes())
    stream.write(np.array([len(d) for d in documents], "<u8").tobytes())
    stream.write(first.astype("<u8").tobytes())
    stream.write(words.astype("<u8").tobytes())
    return len(ids)


def read_sections(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, numbers of ids, and all ids, for each section."""
    while head := stream.read(len(MAGIC) + 32):
        if head[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        documents, ids, blocks, words = struct.unpack("<4Q", head[len(MAGIC) :])
        own = np.frombuffer(stream.read(8 * documents), "<i8")
        sizes = np.frombuffer(stream.read(8 * documents), "<u8").astype(np.int64)
        stream.read(8 * blocks)
        found = decode_ids(np.frombuffer(stream.read(8 * words), "<u8"))
        if len(found) != ids:
            raise ValueError("a section of a token file is damaged")
        yield own, sizes, found


_FILES = "part int, number int, staged string, documents long, ids long"


def _write(folder: str, tokenizer: str):
    """Write the sorted documents of a partition, a new file after :data:`FILE_IDS` ids."""
    from pyspark import TaskContext

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, number, file = TaskContext.get().partitionId(), 0, None
        names, waiting, size, documents, ids = [], [], 0, 0, 0
        end = np.array([END_ID], np.uint32)

        def closed() -> pa.RecordBatch:
            file.stream.close()
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "staged": file.name, "documents": documents, "ids": ids}],
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("staged", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
            )

        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                file = file or filesets.open_staged(folder)
                names.append(doc_id)
                waiting.append(np.concatenate([own, end]))
                size += len(waiting[-1])
                if size >= SECTION_IDS:
                    ids += write_section(file.stream, names, waiting)
                    documents += len(names)
                    names, waiting, size = [], [], 0
                    if ids >= FILE_IDS:
                        yield closed()
                        number, file, documents, ids = number + 1, None, 0, 0
        if names:
            ids += write_section(file.stream, names, waiting)
            documents += len(names)
        if file:
            yield closed()

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order below ``folder``, each
    followed by :data:`END_ID`. Returns the manifest: a row for each file, in order.

    Null texts count as empty; rows without an id come first, with id -1; repeated ids stay
    repeated. Other columns are not read. ``folder`` must be new and reachable by every executor.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    return filesets.publish(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_write(folder, tokenizer), _FILES),
        folder,
        ".s8b",
    )


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for each document: how many ids stand before it
    in the whole set, how many it has, and the checksum of its ids as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with filesets.open_published(folder, name) as stream:
                    for own, sizes, ids in read_sections(stream):
                        data = memoryview(ids.astype("<u4").tobytes())
                        ends = np.cumsum(sizes)
                        sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        start += len(ids)

    before = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    return filesets.dealt(manifest.select("file", before.alias("start"))).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold. ``tokenizers`` is the
    folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    target = shared_scratch(spark, "token-files")
    return read_token_files(write_token_files(table(spark, folder, "documents"), target, path), target)
