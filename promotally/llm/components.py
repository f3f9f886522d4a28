"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotally.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of edges (a, b) with the label of its component: (node, label).

    In every round a node moves to its smallest neighbour and on to that one's own choice, and
    edges inside a merged group vanish. Chains at least halve in every round, and no
    neighbourhood is ever gathered in one place. The rounds' tables are written, so a lost
    executor repeats no earlier round. Edges from a node to itself or to null are left out.
    """
    edges = written(edges.where("a <> b").select("a", "b"), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        choice = written(both.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "choices")
        further = choice.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        moves = written(choice.join(further, "parent").select("node", "root"), "moves")
        labels = labels.join(moves.withColumnRenamed("node", "label"), "label", "left") \
            .select("node", F.coalesce("root", "label").alias("label"))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end) \
                .drop(end).withColumnRenamed("root", end)
        edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    return written(labels, "components")
