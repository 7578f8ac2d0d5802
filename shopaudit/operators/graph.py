"""Connected components, by alternating star contraction.

Members (for example customers) are linked through shared attributes (for example IP
addresses).  Each attribute first becomes a star: every member holding it is linked to
the attribute's smallest member.  An attribute shared by many members therefore costs one
link per member, never one per pair of members, and connectivity is unchanged.

The links are then contracted with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):

* large star: every node's larger neighbours are re-linked to the node's smallest
  neighbour (or the node itself);
* small star: every node and its smaller neighbours are re-linked to the smallest of them.

Links are kept oriented from the larger to the smaller id.  Neither step adds links, and
the rounds needed grow with the logarithm of the component size, not with its diameter.
The work stops when the links form stars: every member has at most one parent and no
parent has a parent of its own; the parent is then the component's smallest member.

Hot nodes: a node's smallest neighbour is an aggregation, combined before the shuffle.  It
is checkpointed before it is joined to the links.  Adaptive execution can only split an
oversized join partition when both sides come straight from a shuffle, so joining the
aggregate itself would leave all links of a hub to one task.

Checkpoints go to the session's shared folder and cut the lineage: a lost executor costs at
most one step of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.session import storage_root


def _flip(links: DataFrame) -> DataFrame:
    return links.select(F.col("v").alias("u"), F.col("u").alias("v"))


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(_flip(links))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    neighbours = (links.join(low, "u").where(F.col("v") != F.col("m"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return neighbours.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether no node has two parents and no parent has one: one pass over node roles."""
    roles = (links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
             .unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
             .groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
    return roles.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def contract_links(links: DataFrame) -> DataFrame:
    """Reduce links ``(u, v)`` to stars: one row ``(u, v)`` per node that is not the smallest
    of its component, where ``v`` is that smallest node."""
    storage_root(links.sparkSession)
    links = (links.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    while not _is_star_forest(links):
        links = small_star(large_star(links).checkpoint()).checkpoint()
    return links


def connected_components(edges: DataFrame, member: str, attribute: str) -> DataFrame:
    """Label every member with the smallest member id of its component.

    ``edges`` holds ``(member, attribute)`` pairs, neither NULL.  Returns
    ``(member, component)``, one row per member.
    """
    storage_root(edges.sparkSession)
    edges = edges.select(member, attribute).distinct().checkpoint()
    hub = edges.groupBy(attribute).agg(F.min(member).alias("hub")).checkpoint()
    parent = (contract_links(edges.join(hub, attribute)
                             .select(F.col(member).alias("u"), F.col("hub").alias("v")))
              .select(F.col("u").alias(member), F.col("v").alias("component")))
    return (edges.select(member).distinct().join(parent, member, "left")
            .select(member, F.coalesce("component", member).alias("component")))
