"""Connected components of a large undirected graph, as repeated Spark joins.

Uses the alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014), which converges in O(log^2 n) rounds whatever the
diameter, so long duplicate chains cost no more rounds than short ones.

Edges are kept oriented from the larger node to the smaller one. Each round is
two grouped minimums and two joins; the edge set is written to the session's
checkpoint folder after every round, so lineage stays short and a lost
executor recomputes at most one round. The result maps every node to the
smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.session import shared_root


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _by_node(nb: DataFrame):
    # Grouped on a struct, the minimums get a shuffle of their own, which lets the join after them split a hub.
    return nb.groupBy(F.struct("src").alias("k"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    nb = _both_ways(e)
    m = _by_node(nb).agg(F.min("dst").alias("m")).select("k.src", F.least("m", "k.src").alias("m"))
    out = nb.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nb = _both_ways(e).where(F.col("dst") < F.col("src"))
    m = _by_node(nb).agg(F.min("dst").alias("m")).select("k.src", "m")
    linked = nb.join(m, "src").select(F.col("dst").alias("src"), "m").unionByName(m.select("src", "m"))
    return linked.where(F.col("src") != F.col("m")).select("src", F.col("m").alias("dst")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent (one job)."""
    roles = e.select(F.col("src").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        e.select(F.col("dst").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy("node").agg(F.sum("child").alias("parents"), F.max("parent").alias("is_parent"))
    return per_node.where((F.col("parents") > 1) | ((F.col("parents") > 0) & (F.col("is_parent") > 0))).isEmpty()


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, root)`` for every node that has an edge; ``root`` is its component's minimum.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    duplicates and self-loops do not matter. It is read more than once. Edges that
    already link every node to its component's minimum take no round.
    """
    shared_root(edges.sparkSession)  # checkpoints below need the shared folder
    e = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return e.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
        e.select(F.col("dst").alias("node"), F.col("dst").alias("root"))
    ).distinct()
