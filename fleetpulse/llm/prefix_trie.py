"""The prefix tree of conversations: which openings they share, and what storing them once would save.

Every distinct sequence of first turns is a node. A sequence is named by two 64-bit hashes, each the
exclusive or of its turns' hashes, in which a turn's place counts. Such hashes add up over parts of a
conversation, so a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept
from fleetpulse.llm.trees import subtree_sums

BROADCAST_PARENTS = 10_000
"""Parents with more than one in so many nodes below them are sent to every task; there are fewer than this."""
_ORDER = ["turn", "role", "text"]


def _running(rows: DataFrame, values: dict[str, Column], total: Callable, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add running totals over each conversation, from those inside its parts and those of earlier parts."""
    start, now = Window.unboundedPreceding, Window.currentRow
    inside = Window.partitionBy("conv_id", "part").orderBy(*_ORDER).rowsBetween(start, now)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(start, -1)
    sums = rows.groupBy("conv_id", "part").agg(*(total(v).alias(name) for name, v in values.items()))
    before = sums.select("conv_id", "part", *(F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in values))
    rows = rows.join(before, ["conv_id", "part"])
    return rows.withColumns({n: join(total(v).over(inside), F.col(f"before_{n}")) for n, v in values.items()}).drop(
        *(f"before_{n}" for n in values)
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation, from 1: ``conv_id, turn, role, text, place, part``.

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts become empty.
    ``part`` tells which run of the sorted table a row lies in.
    """
    empty = F.lit("")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = kept(rows.repartitionByRange("conv_id", *_ORDER).withColumn("part", F.spark_partition_id()), "sorted-turns")
    return _running(rows, {"place": F.lit(1)}, F.sum, lambda a, b: a + b)


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """A row for each turn: ``conv_id``, ``depth`` (turns up to it), ``node`` and ``parent`` (the names of the
    sequences with and without it), and ``bytes`` (of its text in UTF-8)."""
    rows = numbered_turns(conversations)
    own = {name: F.xxhash64(F.lit(name), "place", "role", "text") for name in ("a", "b")}
    rows = rows.select("*", *(h.alias(f"own_{name}") for name, h in own.items()))
    rows = _running(rows, {name: F.col(f"own_{name}") for name in own}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(name) for name in own]
    return rows.select(
        "conv_id", F.col("place").alias("depth"), F.struct(*own).alias("node"), F.struct(*before).alias("parent"),
        F.octet_length("text").cast("long").alias("bytes"),
    )


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Nodes below a crowded parent stay where they are."""
    total = nodes.count()
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") * BROADCAST_PARENTS > total
    found = nodes.join(F.broadcast(names.where(crowded).drop("n_children")), "parent", "left")
    known = F.col("parent_conv_id").isNotNull() | F.col("parent").isNull()
    others = found.where(~known).drop("parent_conv_id").join(names.where(~crowded).drop("n_children"), "parent")
    return found.where(known).unionByName(others)


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the tree of ``conversations`` (``conv_id, turn, role, text``; see :func:`numbered_turns`).

    ``members`` lists all conversations by ``conv_id``, if some have no turns. Returns the nodes and the ends.
    A node has ``node`` (its name), ``conv_id`` (the lowest that begins with it), ``depth``,
    ``parent_conv_id`` (null for the root, the empty sequence), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree) and ``saved_tokens``: the bytes of texts that conversations in its
    subtree share with an earlier one. The ends are ``conv_id`` and the ``node`` of its whole sequence.
    Repeated rows are turns of their own. Without conversations there are no nodes. Other columns are not read.
    """
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    turns = kept(conversation_prefixes(conversations), "conversation-prefixes")
    members = (conversations if members is None else members).select("conv_id").distinct()
    nodes = turns.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
    )
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.withColumns({"node": root, "depth": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})
    nodes = kept(nodes.unionByName(top, allowMissingColumns=True), "prefixes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    count = F.coalesce("children", F.lit(0).cast("long"))
    tree = nodes.join(children, "node", "left").withColumns(
        {"children": count, "n_leaves": (count == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
    )
    tree = kept(tree, "prefix-tree")
    named = _with_parent_ids(tree.select("node", "parent", "conv_id", "depth", "n_convs", F.col("children").alias("n_children")))
    found = named.drop("parent").join(subtree_sums(tree, ["n_leaves", "saved_tokens"]), "node")
    last = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))
    return found, ends


ID_RANGE_BITS = 10
"""Ids are written down together if they agree in all but so many last bits."""


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node, which come one after the other, in portions of any length."""
    node, digest, types = None, None, [pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        done = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["a", "b", "digest"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, digest.hexdigest()), types)], names=["a", "b", "digest"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 ``digest`` of the ids that end there, ascending and joined by commas, however
    many they are."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    runs = ends.groupBy("node", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    rows = runs.select("node.a", "node.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
    found = rows.select("a", "b", "ids").mapInArrow(_hash_ids, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")


def trie_report(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, with ``ends_sha256`` (see :func:`ends_digests`)."""
    nodes, ends = prefix_trie(conversations, members)
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.join(ends_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.lit(nobody)).alias("ends_sha256"),
    )
