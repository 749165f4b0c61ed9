"""Connected components of a graph given as a table of links.

Links are rewired in turns until every node hangs on the smallest node of its
component: first each node passes the smallest neighbour it knows to its
larger neighbours, then to its smaller ones. The number of turns grows with
the logarithm of the longest chain. A node with very many neighbours only
meets a minimum per node (aggregated before the shuffle) and a join that
Spark splits when it is skewed; no neighbour list is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import ensure_checkpoint_dir


def _pass_smallest(links: DataFrame) -> DataFrame:
    """Every node ``a`` tells its neighbours ``b`` the smallest node it knows."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")) \
        .select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return links.join(smallest, F.col("a") == F.col("k"))


def link_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node.

    ``links`` has two columns of one comparable type, the ends of each link;
    direction and repeats do not matter. Returns ``item`` and ``label`` for the
    nodes that are linked to another one and are not the smallest themselves.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left, right = links.columns
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where("a != b").distinct().checkpoint())
    state = None
    while True:
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("label"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = _pass_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a != b").distinct()
        up = _pass_smallest(down)
        edges = (up.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(up.select("a", F.col("m").alias("b")))
                 .where("a != b").distinct().checkpoint())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every item, where items are linked by the values they share.

    ``links`` has columns ``item`` (a comparable id, e.g. a struct) and
    ``value`` (NULL for an item that links to nothing). Returns ``item`` and
    ``label`` = the smallest item of its component. Each value links its items
    to the smallest of them, so a value that a third of all items share gives
    one link per item and no pairs.
    """
    pairs = links.select("item", "value").distinct()
    first = (pairs.where(F.col("value").isNotNull()).groupBy("value")
             .agg(F.min("item").alias("first")))
    found = link_components(pairs.join(first, "value").select("item", "first"))
    return (pairs.select("item").distinct().join(found, "item", "left")
            .select("item", F.coalesce("label", "item").alias("label")))
