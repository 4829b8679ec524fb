"""Groups of linked nodes, from candidates that share a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch

#: Takes pairs (a, b) and returns those that are links.
Verify = Callable[[DataFrame], DataFrame]
#: Takes (bucket, node, component) and returns pairs (a, b) that hold every link between components.
Candidates = Callable[[DataFrame], DataFrame]


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round merges every node with one neighbour: by turns the smallest, which ends stars at
    once, and the first in a random order, which shortens chains by a constant factor.  So the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = scratch.store("edges", links.select("a", "b").where("a != b").distinct())
    names = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = F.struct(F.lit(0) if turn % 2 else F.xxhash64(F.col("b"), F.lit(turn)), "b")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(edges.select("a", F.col("a").alias("b"))).unionByName(edges.select(F.col("b").alias("a"), "b"))
        merged = scratch.store("merged", both.groupBy("a").agg(F.min(order)["b"].alias("into")))
        left, right = merged.toDF("a", "left"), merged.toDF("b", "right")
        edges = scratch.store(
            "edges",
            edges.join(left, "a").join(right, "b").where("left != right").select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct(),
        )
        if names is None:
            names = merged.toDF("node", "root")
        else:
            renamed = names.join(merged.toDF("root", "into"), "root", "left")
            names = scratch.store("names", renamed.select("node", F.coalesce("into", "root").alias("root")))
    if names is None:
        return edges.toDF("node", "component")
    smallest = scratch.store("smallest", names.groupBy("root").agg(F.min("node").alias("component")))
    return scratch.store("components", names.join(smallest, "root").select("node", "component"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The distinct rows (bucket, node) whose bucket holds at least two different nodes."""
    inside = Window.partitionBy("bucket").orderBy("node")
    near = members.select("bucket", "node", F.lag("node").over(inside).alias("before"), F.lead("node").over(inside).alias("after"))
    return near.where("before != node OR after != node").select("bucket", "node").distinct()


def linked_groups(members: DataFrame, verify: Verify, scratch: Scratch, across: Candidates) -> DataFrame:
    """(node, component) over all links between nodes that share a bucket (see ``shared_buckets``).

    First every node is compared with one node of each of its buckets, the one that meets the most
    others.  In a group of altered copies that is the text they stem from, so this joins most of the
    group.  Then the buckets whose nodes are still in different components go to ``across``, which
    names the pairs that may link them.  So no group of copies gives all of its pairs, and no link
    between groups is lost.
    """
    sizes = scratch.store("sizes", members.groupBy("bucket").agg(F.count("*").alias("size")))
    central = scratch.store("central", members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("met")))
    hubs = scratch.store("hubs", members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub")))
    first = members.join(hubs, "bucket").where("node != hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    first = scratch.store("first", first)
    links = scratch.store("links", verify(first))
    groups = components(links, scratch)
    named = scratch.store(
        "named",
        members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")),
    )
    split = named.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    split = scratch.store("split", split.select("bucket"))
    if split.isEmpty():
        return groups
    second = across(named.join(split, "bucket"))
    second = second.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    found = scratch.store("across", verify(scratch.store("second", second)))
    if found.isEmpty():
        return groups
    # Only whole groups are merged now; nodes without a link so far are groups of their own.
    bridges = found.join(groups.toDF("a", "one"), "a", "left").join(groups.toDF("b", "other"), "b", "left")
    merged = components(bridges.select(F.coalesce("one", "a").alias("a"), F.coalesce("other", "b").alias("b")), scratch)
    renamed = groups.join(merged.toDF("component", "into"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return scratch.store("groups", renamed.unionByName(merged.join(groups, "node", "left_anti")))
