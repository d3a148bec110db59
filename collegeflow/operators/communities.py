"""Groups in a weighted graph: nodes tied more closely to each other than their total ties would suggest.

Every node starts alone and moves to the neighbouring group that raises the modularity most, that is the
weight of its links into the group less what chance would give. Half of the nodes, drawn by a hash, decide in
each turn, so that two nodes don't keep swapping places. When nobody gains any more, groups become
the nodes of a smaller graph and the same goes on there, until nothing merges. Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collegeflow.sources.workspace import stored

#: Turns on one graph at most; what has not settled by then moves on with the contracted graph.
MOST_TURNS = 12


def _settle(edges: DataFrame, places: DataFrame, total: int) -> DataFrame:
    """``node``, ``strength`` and ``place`` (the group joined), from ``edges`` in both directions and lone nodes."""
    quiet = 0
    for turn in range(MOST_TURNS):
        sizes = places.groupBy("place").agg(F.sum("strength").alias("size"))
        pull = edges.join(places.select(F.col("node").alias("other"), "place"), "other").groupBy("node", "place").agg(F.sum("weight").alias("pull"))
        stay = places.select("node", "place", F.lit(0).cast("long").alias("pull"))
        options = pull.unionByName(stay).groupBy("node", "place").agg(F.sum("pull").alias("pull")).join(sizes, "place")
        here = places.select("node", "strength", F.col("place").alias("now"))
        own = F.col("place") == F.col("now")
        others = F.col("size") - F.when(own, F.col("strength")).otherwise(0)
        # In whole numbers, so that equal gains are equal: ties go to the group a node is in, then to the smaller one.
        gain = F.col("pull").cast("decimal(38,0)") * total - F.col("strength").cast("decimal(19,0)") * others
        best = options.join(here, "node").groupBy("node", "strength", "now").agg(F.max_by("place", F.struct(gain, own, -F.col("place"))).alias("best"))
        decides = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moved = best.select("node", "strength", F.when(decides, F.col("best")).otherwise(F.col("now")).alias("place"), "now")
        moved = stored(moved, "places")
        quiet = quiet + 1 if moved.where("place <> now").isEmpty() else 0
        places = moved.drop("now")
        if quiet == 2:  # both halves had their turn
            break
    return places


def close_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id`` (the group's smallest node) of all nodes in ``links(a, b, weight)``.

    ``links`` holds each pair once, with whole positive weights.
    """
    edges = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"), "weight").union(links.select("b", "a", "weight")), "edges")
    strengths = stored(edges.groupBy("node").agg(F.sum("weight").alias("strength")), "strengths")
    total = strengths.agg(F.sum("strength")).first()[0]
    groups = strengths.select("node", F.col("node").alias("group"))
    if total is None:
        return groups.withColumnRenamed("group", "group_id")
    nodes = strengths.count()
    while True:
        settled = _settle(edges, strengths.withColumn("place", F.col("node")), total)
        joined = settled.select(F.col("node").alias("group"), "place")
        groups = stored(groups.join(joined, "group").select("node", F.col("place").alias("group")), "groups")
        strengths = stored(settled.groupBy(F.col("place").alias("node")).agg(F.sum("strength").alias("strength")), "strengths")
        if (left := strengths.count()) == nodes:
            break
        nodes = left
        side = lambda name: joined.select(F.col("group").alias(name), F.col("place").alias(f"{name}_place"))
        edges = edges.join(side("node"), "node").join(side("other"), "other").where("node_place <> other_place")
        edges = edges.groupBy(F.col("node_place").alias("node"), F.col("other_place").alias("other")).agg(F.sum("weight").alias("weight"))
        edges = stored(edges, "edges")
    first = groups.groupBy("group").agg(F.min("node").alias("group_id"))
    return groups.join(first, "group").select("node", "group_id")
