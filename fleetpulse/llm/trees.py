"""Sums over the subtrees of trees of any size and depth, by parallel tree contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept


def _contract(live: DataFrame, values: list[str], turn: int) -> DataFrame:
    """One round. Leaves are raked off: their sums go to their parents. Then chains are compressed: a node
    with a single child leaves its place to it, unless a neighbour in the chain does so in this round.

    ``raked`` nodes are finished. The others stay; ``gone`` names the node that stood above one until now,
    and ``above_*`` is what that node has beyond the child's own sum.
    """
    leaves = live.where("children = 0")
    own = [F.sum(F.col(v) + F.col(f"carried_{v}")).alias(f"more_{v}") for v in values]
    gains = leaves.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("fewer"), *own)
    none = F.lit(0).cast("long")
    rest = live.where("children > 0").join(gains, "node", "left")
    rest = rest.withColumns(
        {v: F.col(v) + F.coalesce(f"more_{v}", none) for v in values}
        | {"children": F.col("children") - F.coalesce("fewer", none)}
    ).drop("fewer", *(f"more_{v}" for v in values))

    below = rest.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    draw = lambda node: F.xxhash64(F.lit(turn), node)
    goes = (
        (F.col("children") == 1)
        & F.col("parent").isNotNull()
        & (draw("node") > draw("parent"))
        & (draw("node") > draw("child"))
    )
    rest = rest.join(below, "node", "left").withColumn("goes", F.coalesce(goes, F.lit(False)))
    moves = rest.where("goes").select(
        F.col("child").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("next"),
        *(F.col(v).alias(f"above_{v}") for v in values), *(F.col(f"carried_{v}").alias(f"over_{v}") for v in values),
    )
    stay = rest.where("not goes").drop("goes", "child").join(moves, "node", "left")
    stay = stay.withColumns({f"above_{v}": F.col(f"above_{v}") + F.col(f"carried_{v}") for v in values})
    stay = stay.withColumns(
        {f"carried_{v}": F.coalesce(F.col(f"above_{v}") + F.col(f"over_{v}"), F.col(f"carried_{v}")) for v in values}
        | {"parent": F.coalesce("next", "parent"), "raked": F.lit(False)}
    ).drop("next", *(f"over_{v}" for v in values))
    return stay.unionByName(leaves.withColumn("raked", F.lit(True)), allowMissingColumns=True)


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Add up ``values`` (long columns without nulls) over the subtree of every node, itself included.

    ``tree`` is a stored table of ``node``, ``parent`` (null for a root), ``children`` (their number) and the
    values. Returns ``node`` and the sums under the same names. Rounds grow with the logarithm of the number
    of nodes, not with the depth; each is written before the next, and tables shrink from round to round.
    """
    carried = {f"carried_{v}": F.lit(0).cast("long") for v in values}
    live, rounds = tree.select("node", "parent", "children", *values).withColumns(carried), []
    while not live.isEmpty():
        rounds.append(kept(_contract(live, values, len(rounds)), "contracted-tree"))
        live = rounds[-1].where("not raked").drop("raked", "gone", *(f"above_{v}" for v in values))
    sums = tree.select("node", *values).limit(0)
    for done in reversed(rounds):
        # A node that made way for its child lies above it: it has the child's sum and its own share.
        above = done.where("gone is not null").select("gone", "node", *(f"above_{v}" for v in values)).join(sums, "node")
        above = above.select(F.col("gone").alias("node"), *((F.col(v) + F.col(f"above_{v}")).alias(v) for v in values))
        sums = kept(sums.union(above).union(done.where("raked").select("node", *values)), "subtree-sums")
    return sums
