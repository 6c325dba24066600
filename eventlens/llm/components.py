"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

_BY_ID_ROUNDS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    ``component`` is the smallest node that can be reached.  In each round every
    node hooks onto the first of its neighbors and itself, and the graph is
    contracted to what is left between hooked nodes.  "First" is by id for two
    rounds, which settles stars around their smallest node, and by a new random
    order afterwards, which shortens chains by a constant factor per round.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = stored(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")),
        "labels",
    )
    turn = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(
            (F.lit(0) if turn < _BY_ID_ROUNDS else F.xxhash64(F.col(c), F.lit(turn))).alias("order"),
            F.col(c).alias("to"),
        )
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(
            both.groupBy("a")
            .agg(F.min(F.least(rank("a"), rank("b"))).alias("best"))
            .select(F.col("a").alias("at"), F.col("best")["to"].alias("to")),
            "hooks",
        )
        left, right = hooks.toDF("a", "to_a"), hooks.toDF("b", "to_b")
        edges = stored(
            edges.join(left, "a")
            .join(right, "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "edges",
        )
        labels = stored(
            labels.join(hooks, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "labels"
        )
        turn += 1
    smallest = stored(labels.groupBy("at").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "at").select("node", "component")
