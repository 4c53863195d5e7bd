"""Connected components of a large graph, by repeated contraction.

Each round points every node at its smallest neighbour, follows those pointers
twice and merges the nodes that meet; the remaining edges shrink until none is
left. Links stay in tables throughout: neither edges nor components pass
through the driver, and every round is stored, so a lost executor costs a
re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.session import materialize, run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node that occurs in ``edges`` (columns ``a``, ``b``, one type).

    Nodes share a root exactly when a path joins them. Loops and repeated
    edges are allowed; an empty table gives an empty result.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), f"{folder}/edges-0")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        step = len(rounds) + 1
        both = edges.union(edges.select("b", "a"))
        parent = materialize(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up")),
            f"{folder}/parents-{step}",
        )
        parent = materialize(_follow(parent, parent), f"{folder}/jumps-{step}")
        rounds.append(parent)
        ends = edges.join(parent.toDF("a", "up_a"), "a").join(parent.toDF("b", "up_b"), "b")
        edges = materialize(
            ends.select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
            .filter("a <> b")
            .distinct(),
            f"{folder}/edges-{step}",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        roots = _follow(rounds.pop(), roots)
    return roots.select("node", F.col("up").alias("root"))


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """Each pointer moved on by ``onward``; where that has no entry the pointer stays."""
    return pointers.join(onward.toDF("up", "next"), "up", "left").select("node", F.coalesce("next", "up").alias("up"))
