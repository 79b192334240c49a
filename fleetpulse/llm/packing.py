"""Packing documents into token sequences of fixed capacity by best fit, in parallel rounds.

A document longer than a sequence is cut; its full pieces are sequences of their own. The other
pieces are placed in rounds over all pieces and all open sequences at once:

* Sort pieces and gaps together by size. Going up, every gap takes the largest piece before it that
  no smaller gap has taken, so a round gives each open sequence at most one piece. Like brackets, a
  piece and its gap stand at the same depth of the sorted list with nothing of that depth between
  them. Depths follow from counts by size and ranks within a size, so each depth is matched on its
  own, and two gaps never want the same piece.
* Update the gaps and repeat until the smallest piece exceeds the largest gap. Then open as many
  sequences as the rest needs at least, and deal the pieces out to them in rows by falling size, for
  as long as the sequence with the largest pieces has room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept, table
from fleetpulse.llm.tokens import encoder

CAPACITY = 2048
END_ID = 0
RANK_BUCKETS = 8
BUCKET_PIECES = 50_000_000
"""The ranking of equally long pieces is split into at least so many parts, as one length may be very common, and
into one more for each so many pieces in all."""

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, own in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(own, np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def _ranked(rows: DataFrame, order: list[Column], weight: Column, buckets: int) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over all rows of earlier classes, and ``rank``, from 1
    within the class. A class is a size, kind and bucket; there are few, however many rows."""
    classes = ["size", "gap", "bucket"]
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    upto = Window.orderBy(*order, "gap", "bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy(*classes).agg(F.sum(weight).alias("n"))
    counts = counts.select(*classes, (F.sum("n").over(upto) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*classes).orderBy("id"))
    return rows.withColumn("rank", rank).join(F.broadcast(counts), classes)


def _opened(pieces: DataFrame, sequences: int, capacity: int, buckets: int) -> DataFrame:
    """Deal pieces out to new sequences: ``id, size, sequence, offset``, the last two null for
    pieces that stay over."""
    placed = _ranked(pieces.withColumn("gap", F.lit(False)), [F.desc("size")], F.lit(1), buckets)
    place = F.col("before") + F.col("rank") - 1
    placed = placed.select("id", "size", F.expr(f"(before + rank - 1) div {sequences}").alias("row"), (place % sequences).alias("column"))
    placed = kept(placed, "dealt-pieces")
    heads = placed.where(f"column = 0 and row < {capacity}")
    full = Window.orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = heads.select("row", F.sum("size").over(full).alias("most")).where(f"most <= {capacity}").count()
    own = Window.partitionBy("column").orderBy("row")
    fits = placed.where(f"row < {rows}").select(
        "id",
        "size",
        F.first("id").over(own).alias("sequence"),
        (F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")).alias("offset"),
    )
    return fits.unionByName(placed.where(f"row >= {rows}").select("id", "size"), allowMissingColumns=True)


def _matched(pieces: DataFrame, gaps: DataFrame, buckets: int) -> DataFrame:
    """One round: all pieces and gaps with the gap or piece each is matched with, if any."""
    both = pieces.select("id", "size", F.lit(False).alias("gap")).union(gaps.select("id", "size", F.lit(True).alias("gap")))
    both = _ranked(both, [F.asc("size")], F.when(F.col("gap"), -1).otherwise(1), buckets)
    depth = F.when(F.col("gap"), F.col("before") - F.col("rank") + 1).otherwise(F.col("before") + F.col("rank"))
    own = Window.partitionBy("depth").orderBy("size", "gap")
    row = F.struct("id", "size", "gap")
    return (
        both.withColumn("depth", depth)
        .select("id", "size", "gap", F.lead(row).over(own).alias("after"), F.lag(row).over(own).alias("prior"))
        .select(
            "id",
            "size",
            "gap",
            F.when(F.col("gap") & ~F.col("prior.gap"), F.col("prior"))
            .when(~F.col("gap") & F.col("after.gap"), F.col("after"))
            .alias("mate"),
        )
    )


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces ``(id, size)``, of 1 to ``capacity`` tokens each, into few sequences.

    ``pieces`` is a stored table with distinct ids. Returns ``id, sequence, offset``; a sequence is
    named by the id of its first piece.
    """
    placed = pieces.where(F.col("size") == capacity).select("id", F.col("id").alias("sequence"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("size") < capacity)
    while True:
        total, large, many = left.agg(F.sum("size"), F.count_if(F.col("size") > capacity // 2), F.count("*")).first()
        if not total:
            return placed
        buckets = RANK_BUCKETS + many // BUCKET_PIECES
        dealt = kept(_opened(left, max(large, -(-total // capacity)), capacity, buckets), "opened-sequences")
        inside = dealt.where("sequence is not null")
        placed = placed.union(inside.select("id", "sequence", "offset"))
        gaps = inside.groupBy(F.col("sequence").alias("id")).agg((capacity - F.sum("size")).alias("size")).where("size > 0")
        left = dealt.where("sequence is null").select("id", "size")
        while True:
            smallest, largest = left.agg(F.min("size")).first()[0], gaps.agg(F.max("size")).first()[0]
            if smallest is None or largest is None or smallest > largest:
                break
            # Gaps below every piece can take nothing any more.
            matched = kept(_matched(left, gaps.where(F.col("size") >= smallest), buckets), "matched-pieces")
            found = matched.where("not gap and mate is not null")
            placed = placed.union(found.select("id", F.col("mate.id").alias("sequence"), (capacity - F.col("mate.size")).alias("offset")))
            left = matched.where("not gap and mate is null").select("id", "size")
            gaps = matched.where("gap").select("id", (F.col("size") - F.coalesce("mate.size", F.lit(0))).alias("size")).where("size > 0")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts, each followed by :data:`END_ID`, and pack them.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null and empty texts are one end id. Rows with a null or repeated id are packed like others.
    Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_cut(tokenizer, capacity), _PIECES).withColumn("id", F.monotonically_increasing_id())
    pieces = kept(pieces, "pieces")
    places = place_pieces(pieces.select("id", F.col("length").alias("size")), capacity)
    return pieces.join(places, "id").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset"
    )


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences. ``tokenizers`` is the folder of tokenizer files, by
    default the one that ``TOKENIZER_DIR`` names."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_documents(table(spark, folder, "documents"), path)
