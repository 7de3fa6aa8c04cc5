"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, lasting: bool = False) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), except the roots
    themselves; root is the smallest node that links reach.

    Edges are turned towards the smallest neighbour, first from the larger and
    then from the smaller side, until nothing changes. No step adds edges, so a
    component with one very large hub costs no more than its links. The result
    outlives a block of temporary tables if it is to be ``lasting``.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
            .select("e.node", F.col("e.least").alias("root"))
            .where("node != root")
            .distinct()
        )
        edges = stored(small, "links")
        before, state = state, _state(edges)
        if state == before:
            return stored(edges, "components", lasting) if lasting else edges
