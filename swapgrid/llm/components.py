"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours under its smallest neighbour
(large star), then hangs the node and its smaller neighbours there (small
star), until every component is one star around its smallest node.  A node's
neighbours are never gathered in one place: a round is a minimum per node,
combined before the shuffle, and an equi-join in which a node's links are spread
over slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Tasks that the links of one node are spread over.
SLICES = 64


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest b of its a."""
    sliced = links.withColumn("slice", F.pmod(F.xxhash64("b"), F.lit(SLICES)))
    least = sliced.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("slice").alias("slices"))
    return sliced.join(least.select("a", "least", F.explode("slices").alias("slice")), ["a", "slice"]).select("a", "b", "least")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    linked = _with_least(links)
    moved = linked.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(linked.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    `links` has the node columns a and b of one orderable integer type, in any
    direction, with repeats and self-links allowed; links with a null end are
    ignored.  Returns (a, b): each node that is not the smallest of its
    component, and that smallest node.  No links give no rows.  Needs a
    checkpoint folder shared by the cluster.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        links = _small_star(_large_star(links)).checkpoint()
