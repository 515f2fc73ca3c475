"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.session import materialize

TASK_LINKS = 250_000  # links for each task; shuffling few links over many tasks costs more than it saves


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``least``, the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("of"), F.least("of", "least").alias("least"))
    return edges.join(least, F.col("a") == F.col("of")).drop("of")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not itself its component's name.

    A component is named by its smallest node. In turns, every node hands its larger neighbours and
    then its smaller ones to the smallest node it knows, which halves distances, so even long chains
    need few rounds. All steps are minima and joins over the links; nothing gathers a component.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == seen or not state["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        tasks = -(-state["n"] // TASK_LINKS)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        upper = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = _with_least(upper)
        edges = materialize(lower.select("a", F.col("least").alias("b")).unionByName(
            lower.select(F.col("b").alias("a"), F.col("least").alias("b"))).coalesce(tasks).where("a != b").distinct())
