"""Subtree sums and prefix trees against plain computations."""

import hashlib
import random

import pytest

from fleetpulse.llm.prefix_trie import ends_digests, prefix_trie, trie_report
from fleetpulse.llm.tables import kept
from fleetpulse.llm.trees import subtree_sums


def parents(shape, size):
    draw = random.Random(3)
    if shape == "chain":
        return [None, *range(size - 1)]
    if shape == "star":
        return [None] + [0] * (size - 1)
    if shape == "forest":
        return [None if k % 40 == 0 else draw.randrange(k - k % 40, k) for k in range(size)]
    return [None, *(draw.randrange(max(0, k - 3), k) for k in range(1, size))]


@pytest.mark.parametrize("shape, size", [("chain", 40), ("star", 60), ("forest", 90), ("deep", 60), ("chain", 1)])
def test_subtree_sums(spark, shape, size):
    above = parents(shape, size)
    rows = [(k, p, above.count(k), k * k % 17, 1) for k, p in enumerate(above)]
    sums = [[r[3], r[4]] for r in rows]
    for k in range(size - 1, 0, -1):
        if above[k] is not None:
            sums[above[k]] = [x + y for x, y in zip(sums[above[k]], sums[k])]
    tree = kept(spark.createDataFrame(rows, "node long, parent long, children long, x long, n long"), "tree")
    found = {r.node: [r.x, r.n] for r in subtree_sums(tree, ["x", "n"]).collect()}
    assert found == dict(enumerate(sums))


SCHEMA = "turn int, conv_id long, role string, text string, node string"


def test_tree(spark):
    # Made-up turns: null turn first, null role and text empty, repeated rows are turns of their own.
    rows = [
        (2, 7, "user", "b", "x"), (1, 7, "user", "é", None), (None, 8, "user", "é", None), (5, 8, "user", "b", None),
        (5, 8, "user", "b", None), (1, 9, None, None, None), (1, 3, "user", "é", None),
    ]
    members = spark.createDataFrame([(c,) for c in (3, 7, 8, 9, 11, 11)], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), members)
    found = {(r.depth, r.conv_id): tuple(r)[3:] for r in nodes.select("depth", "conv_id", "node", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()}
    assert found == {
        (0, 3): (None, 5, 2, 2, 5), (1, 3): (3, 3, 1, 1, 5), (2, 7): (3, 2, 1, 1, 1), (3, 8): (7, 1, 0, 1, 0), (1, 9): (3, 1, 0, 1, 0),
    }
    last = {r.conv_id: r.depth for r in ends.join(nodes.select("node", "depth"), "node").collect()}
    assert last == {3: 1, 7: 2, 8: 3, 9: 1, 11: 0}


def test_one_conversation_over_many_parts(spark):
    rows = [(k, 1, "user", str(k % 3), None) for k in range(60)] + [(k, 2, "user", str(k % 3), None) for k in range(59)]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {(r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes.collect()}
    assert found == {(d, 1, 2 if d < 60 else 1, 1) for d in range(61)}


def test_digest_of_many_ends(spark):
    ids = [*range(-3000, 5000, 3)]
    one = "struct(1L as a, 2L as b) as node"
    ends = spark.createDataFrame([(i,) for i in reversed(ids)], "conv_id long").selectExpr("conv_id", one)
    assert ends_digests(ends).first().digest == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_empty_table(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
