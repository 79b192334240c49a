"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.75. Each document gets the lowest id that it reaches over links. The join is exact; hashing
shingles to 64 bits is its only approximation.

1. A document can only have a partner if three quarters of its shingles occur in other documents
   too. Shingles travel as short fingerprints in packed blocks, one entry for each block however
   many of its documents share them, to the task that owns their range of values, which reports
   what is shared. Most documents drop out here.
2. Documents with equal sets are collapsed into one.
3. The rest go through a grouped prefix join: a document's rarest shingles form its prefix, of a
   length at which similar documents must share one. Documents with the same size and prefix form
   one group, and groups that share a prefix shingle, directly or through others, one cluster.
4. The members of a cluster are compared as whole sets. Large clusters are cut into blocks, and
   each pair of blocks is a task. A task returns a tree over linked documents, not all links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.tables import kept, table, with_ids
from fleetpulse.llm.wordhash import NOT_SPACE, Words, mix, pack, runs, text_slices, unpack, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_DOCUMENTS = 1000
"""Documents of a cluster compared by one task; larger clusters are split into pairs of blocks."""

_SEVERAL = 0xFFFF


def shingle_sets(texts: pa.Array, length: int) -> Words:
    """The distinct shingles of each text, ascending."""
    found = runs(words(texts, NOT_SPACE), length, short=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.starts))
    order = np.argsort(found.hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
    hashes, owner = found.hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1)))


_PACKED = "part int, slice long, documents int, owners binary, prints binary, profile binary"
_COUNTED = "slice long, shared binary, profile binary"
_PROFILES = "doc_id long, n_shingles long, shared long, sum_a long, sum_b long"


def _fingerprints(length: int, parts: int):
    """Pack each slice of texts into one row for each range of fingerprints. The first range also
    carries the documents' profiles: ids, set sizes, counts of shingles that other documents of the
    slice have, and two sums over the set that name it."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, texts in text_slices(batch.column(1)):
                found = shingle_sets(texts, length)
                sizes = np.diff(found.starts)
                owner = np.repeat(np.arange(len(texts)), sizes)
                profile = np.zeros((5, len(texts)), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    profile[3, full] = np.add.reduceat(found.hashes, found.starts[full])
                    profile[4, full] = np.add.reduceat(mix(found.hashes ^ np.uint64(length)), found.starts[full])
                prints = found.hashes >> np.uint64(16)
                order = np.argsort(prints)
                prints, owner = prints[order], owner[order]
                new = np.ones(len(prints), bool)
                new[1:] = prints[1:] != prints[:-1]
                several = ~new
                several[:-1] |= ~new[1:]
                profile[0] = ids[first : first + len(texts)].view(np.uint64)
                profile[1] = sizes
                profile[2] = np.bincount(owner[several], minlength=len(texts))
                prints, owner = prints[new], np.where(several, _SEVERAL, owner)[new]
                part = ((prints >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1)).tolist()
                name = int.from_bytes(hashlib.blake2b(profile.tobytes(), digest_size=8).digest(), "little", signed=True)
                rows = [
                    (k, name, len(texts), pack(owner[i:j], 2), pack(prints[i:j], 6), None if k else profile.tobytes())
                    for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))
                    if j > i or k == 0
                ]
                types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    names=["part", "slice", "documents", "owners", "prints", "profile"],
                )

    return send


def _count_shared(group: pa.Table) -> pa.Table:
    """For the documents of all slices, count the shingles in one range that other slices have."""
    base = np.concatenate([[0], np.cumsum(group.column("documents").to_numpy())])
    owners, prints = [], []
    for start, owner, values in zip(base, group.column("owners").to_pylist(), group.column("prints").to_pylist()):
        owner = unpack(owner, 2).astype(np.int64)
        owners.append(np.where(owner == _SEVERAL, -1, owner + start))
        prints.append(unpack(values, 6))
    owners, prints = np.concatenate(owners), np.concatenate(prints)
    order = np.argsort(prints)
    prints = prints[order]
    same = np.zeros(len(prints), bool)
    same[1:] = prints[1:] == prints[:-1]
    same[:-1] |= same[1:]
    found = owners[order][same]
    shared = np.bincount(found[found >= 0], minlength=base[-1])
    packed = [pack(shared[i:j], 4) for i, j in zip(base[:-1], base[1:])]
    return pa.table([group.column("slice"), pa.array(packed, pa.binary()), group.column("profile")], names=["slice", "shared", "profile"])


def _profiles(group: pa.Table) -> pa.Table:
    """Add up the counts of one slice over all ranges, and unpack its documents' profiles."""
    profile = next(p for p in group.column("profile").to_pylist() if p)
    ids, sizes, shared, sum_a, sum_b = np.frombuffer(profile, np.int64).reshape(5, -1)
    shared = shared + sum(unpack(s, 4).astype(np.int64) for s in group.column("shared").to_pylist())
    return pa.table([ids, sizes, shared, sum_a, sum_b], names=["doc_id", "n_shingles", "shared", "sum_a", "sum_b"])


def _sets(length: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                found = shingle_sets(texts, length)
                lists = pa.ListArray.from_arrays(pa.array(found.starts, pa.int32()), pa.array(found.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], names=["doc_id", "shingles"])

    return take


def _links(percent: int):
    """Join linked documents of one block, or pair of blocks, to a root each.

    A search from one document compares it with all documents not yet reached; those it is linked
    with are reached and searched from in turn."""

    def search(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        lists = group.column("shingles").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        _, values = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(size)])
        marked = np.zeros(len(values) + 1, np.int32)
        left = np.argsort(size, kind="stable")
        tree: list[tuple[int, int]] = []

        def others(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ends = np.cumsum(size[rows])
            begins = ends - size[rows]
            return values[np.arange(ends[-1]) + np.repeat(starts[rows] - begins, size[rows])], begins

        while len(left) > 1:
            root, left = int(left[0]), left[1:]
            waiting = [root]
            while waiting and len(left):
                one = waiting.pop()
                near = (size[left] * 100 >= size[one] * percent) & (size[left] * percent <= size[one] * 100)
                rows = left[near]
                if not len(rows):
                    continue
                own = values[starts[one] : starts[one + 1]]
                marked[own] = 1
                joined, begins = others(rows)
                common = np.add.reduceat(marked[joined], begins)
                marked[own] = 0
                linked = rows[100 * common >= percent * (size[rows] + size[one] - common)]
                if len(linked):
                    tree += [(int(ids[x]), int(ids[root])) for x in linked]
                    waiting += linked.tolist()
                    left = left[~np.isin(left, linked)]
        a, b = zip(*tree) if tree else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return search


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """The grouped prefix join: ``doc_id, cluster`` for documents that may have partners."""
    tokens = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1")
    own = Window.partitionBy("doc_id")
    # Shingles of a single document come first in a prefix and match nothing, so only their number
    # counts: it shortens the part of the prefix that is left for shared ones.
    needed = F.expr(f"(n * {percent} + 99) div 100")
    prefixes = (
        tokens.join(counts, "token")
        .withColumn("place", F.row_number().over(own.orderBy("documents", "token")))
        .withColumn("common", F.count("*").over(own))
        .where(F.col("place") <= F.col("common") - needed + 1)
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list("token")).alias("prefix"))
        .withColumn("group", F.xxhash64("n", "prefix"))
    )
    prefixes = kept(prefixes, "prefixes")
    places = prefixes.select("group", F.explode("prefix").alias("token")).distinct()
    lowest = places.groupBy("token").agg(F.min("group").alias("b"))
    edges = places.join(lowest, "token").select(F.col("group").alias("a"), "b")
    labels = connected_components(edges).withColumnRenamed("node", "group")
    return (
        prefixes.select("doc_id", "group")
        .join(labels, "group", "left")
        .select("doc_id", F.coalesce("component", "group").alias("cluster"))
    )


def _compared(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.expr(f"int((members + {BLOCK_DOCUMENTS - 1}) div {BLOCK_DOCUMENTS})")
    placed = (
        clusters.join(sizes, "cluster")
        .withColumn("blocks", blocks)
        .withColumn("own", F.expr("int(pmod(xxhash64(doc_id), blocks))"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return (
        placed.join(sets, "doc_id")
        .groupBy("cluster", "i", "j")
        .applyInArrow(_links(percent), "a long, b long")
    )


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each document.

    Words end at ASCII white space, and A-Z count as a-z. A text of fewer than ``shingle_words``
    words is one shingle. A null or blank text has none and is linked with nothing. ``doc_id``
    names a document: its rows should be one, repeated rows give one result, and rows without an id
    are left out. Other columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    profiles = kept(
        texts.mapInArrow(_fingerprints(shingle_words, parts), _PACKED)
        .groupBy("part")
        .applyInArrow(_count_shared, _COUNTED)
        .groupBy("slice")
        .applyInArrow(_profiles, _PROFILES)
        .dropDuplicates(["doc_id"]),
        "shingle-profiles",
    )
    hopeful = profiles.where(f"n_shingles > 0 and 100 * shared >= {percent} * n_shingles")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    firsts = hopeful.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    firsts = kept(hopeful.join(firsts, same_set).select("doc_id", "first"), "equal-sets")
    chosen = with_ids(texts, firsts.where("doc_id = first").select("doc_id"), "doc_id").dropDuplicates(["doc_id"])
    sets = kept(chosen.mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    clusters = kept(_clusters(sets, percent), "clusters")
    labels = connected_components(_compared(sets, clusters, percent)).withColumnRenamed("node", "first")
    found = firsts.join(labels, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    return profiles.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates. Rows without an id
    stay."""
    dropped = near_duplicate_components(documents).where("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicate_components(table(spark, folder, "documents"))
