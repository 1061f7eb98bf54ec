"""Walking a parent-pointer tree (such as the category tree) with joins.

Each step joins the walk's current node to its parent, for all walks at once,
so the number of Spark jobs grows with the depth of the tree, not its size.
A walk stops at a node without a parent, at a parent id that matches no node
(a broken link) or at a node it already visited (a cycle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, label_col: str) -> DataFrame:
    """For every node: ``root_id``, ``depth``, ``labels`` (root first), ``visited`` ids and ``broken``.

    ``visited`` lists the ids the walk reached, starting node first, each once.
    """
    links = nodes.select(
        F.col(id_col).alias("_pid"), F.col(parent_col).alias("_pparent"), F.col(label_col).alias("_plabel")
    ).dropDuplicates(["_pid"])
    state = nodes.select(
        F.col(id_col).alias("node_id"),
        F.col(id_col).alias("cur"),
        F.col(parent_col).alias("next"),
        F.lit(0).alias("depth"),
        F.array(F.col(label_col)).alias("labels"),
        F.array(F.col(id_col)).alias("visited"),
        F.lit(0).alias("broken"),
        F.col(parent_col).isNull().alias("done"),
    ).dropDuplicates(["node_id"])
    finished = None
    while True:
        active = state.where(~F.col("done"))
        stopped = state.where(F.col("done"))
        finished = stopped if finished is None else finished.unionByName(stopped)
        if not active.limit(1).collect():
            break
        step = active.join(links, active["next"] == links["_pid"], "left")
        missing = F.col("_pid").isNull()
        repeat = F.array_contains(F.col("visited"), F.col("next"))
        stop = missing | repeat
        state = step.select(
            "node_id",
            F.when(stop, F.col("cur")).otherwise(F.col("_pid")).alias("cur"),
            F.when(stop, F.col("next")).otherwise(F.col("_pparent")).alias("next"),
            F.when(stop, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            F.when(stop, F.col("labels")).otherwise(F.concat(F.array(F.col("_plabel")), F.col("labels"))).alias("labels"),
            F.when(stop, F.col("visited")).otherwise(F.concat(F.col("visited"), F.array(F.col("_pid")))).alias("visited"),
            F.when(stop, F.lit(1)).otherwise(F.lit(0)).alias("broken"),
            (stop | F.col("_pparent").isNull()).alias("done"),
        )
        # Cut the lineage each step so a deep tree does not grow one long plan.
        state = state.checkpoint()
    return finished.select(
        "node_id", F.col("cur").alias("root_id"), "depth", "labels", "visited", "broken"
    )
