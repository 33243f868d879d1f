"""Communities of trends that are listed together, by modularity.

A division of a graph has a high modularity when its communities hold more edge weight
than their nodes' total weights would lead to by chance. So a trend that is listed with
everything ties no two groups together: edges to it are expected anyway.

Nodes move to the neighbouring community that raises modularity most, in rounds in which
about half of them may move, since two nodes that swap places gain nothing. When few still
move, communities become the nodes of a smaller graph, and the moves start again there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.operators.graph import listing_count, shared_listings
from trendscope.sources.tables import written

#: Two trends are tied if they are listed together so many times as often as by chance.
MIN_LIFT = 2
#: Rounds of moves on one graph, and how often the graph is made smaller, at most.
MAX_ROUNDS = 6
MAX_LEVELS = 3
#: A graph is made smaller once at most this share of its nodes moved in two rounds.
FEW_MOVES = 0.05


def _moved(links: DataFrame, nodes: DataFrame, total: float, half: int) -> DataFrame:
    """One round of moves. `nodes` has node, weight and community; `links` both directions of all edges."""
    sizes = nodes.groupBy("community").agg(F.sum("weight").alias("community_weight"))
    near = links.join(nodes.select(F.col("node").alias("dst"), "community"), "dst")
    near = near.select(F.col("src").alias("node"), "community", F.col("weight").alias("shared"))
    # A node may also stay where it has no neighbour.
    stay = nodes.select("node", "community", F.lit(0.0).alias("shared"))
    options = near.unionByName(stay).groupBy("node", "community").agg(F.sum("shared").alias("shared"))
    own = nodes.select("node", "weight", F.col("community").alias("own"))
    others = F.col("community_weight") - F.when(F.col("community") == F.col("own"), F.col("weight")).otherwise(0)
    gain = F.col("shared") - F.col("weight") * others / total
    # Rounding must not move a node between equally good communities, so staying goes first.
    order = F.struct(F.round(gain, 9), F.col("community") == F.col("own"), "community")
    best = options.join(own, "node").join(sizes, "community").groupBy("node", "weight", "own").agg(F.max_by("community", order).alias("best"))
    may_move = F.pmod(F.xxhash64("node", F.lit(half // 2)), F.lit(2)) == half % 2
    return best.select("node", "weight", F.when(may_move, F.col("best")).otherwise(F.col("own")).alias("community"), "own")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """(node, community) for every node of undirected `src`/`dst`/`weight` edges.

    A community is named by one of its nodes. Edges need a positive weight and are given
    once. An empty graph has no communities.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    links = written(edges.select("src", "dst", "weight").unionByName(back), "links")
    found = None
    for _ in range(MAX_LEVELS):
        nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("weight"))
        nodes = written(nodes.withColumn("community", F.col("node")), "nodes")
        size, total = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
        between = links.where("src <> dst")
        moves = 0
        for k in range(MAX_ROUNDS if size else 0):
            after = written(_moved(between, nodes, total, k), "moves")
            nodes = after.drop("own")
            # Each node may move in one of two rounds.
            moves += after.where("community <> own").count()
            if k % 2:
                if moves <= FEW_MOVES * size:
                    break
                moves = 0
        names = nodes.select("node", "community")
        if found is None:
            found = names
        else:
            inner = names.withColumnRenamed("node", "inner")
            found = found.withColumnRenamed("community", "inner").join(inner, "inner").select("node", "community")
        if names.select("community").distinct().count() == size:
            break
        links = written(
            links.join(names.select(F.col("node").alias("src"), F.col("community").alias("a")), "src")
            .join(names.select(F.col("node").alias("dst"), F.col("community").alias("b")), "dst")
            .groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
            .agg(F.sum("weight").alias("weight")),
            "links",
        )
    return found


def trend_communities(trends: DataFrame, min_shared: int = 5) -> DataFrame:
    """The community of every trend name that is tied to another.

    Names are tied when they share at least `min_shared` listings and at least MIN_LIFT
    times as many as they would by chance. A trend that is listed nearly everywhere shares
    listings with all others by chance alone, so it holds no community together. Ties are
    weighted by the Jaccard similarity of the names' listings. Returns Trend_Name, community
    (the name of one of its trends) and size.
    """
    total = listing_count(trends)
    shared = written(shared_listings(trends, min_shared), "shared")
    own = shared.where(F.col("trend_a") == F.col("trend_b"))
    side = lambda name, n: own.select(F.col("trend_a").alias(name), F.col("shared").alias(n))
    pairs = shared.where(F.col("trend_a") < F.col("trend_b")).join(side("trend_a", "n_a"), "trend_a").join(side("trend_b", "n_b"), "trend_b")
    by_chance = F.col("n_a").cast("double") * F.col("n_b") / max(total, 1)
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    edges = pairs.where(F.col("shared") >= MIN_LIFT * by_chance).select(
        F.col("trend_a").alias("src"), F.col("trend_b").alias("dst"), similarity.alias("weight")
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("community"))
    return modularity_communities(edges).select(F.col("node").alias("Trend_Name"), "community", size.alias("size"))
