"""Directed co-appearance graph: edges, degrees and breadth-first search.

Adjacency lines (hero_id, neighbors) list directed edges hero_id -> neighbour, possibly
with repeats, over several lines per vertex. Traversal runs as one small Spark job per
level: the frontier (vertices first reached at the previous level) is joined to the edge
table, already-visited vertices are removed with an anti-join, and the new frontier is
checkpointed so the plan does not grow with depth. Only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import checkpoint_root

MAX_DEPTH = 10
BROADCAST_VERTICES = 1_000_000


def edge_listings(appearances: DataFrame) -> DataFrame:
    """(src, dst, n_listed): each distinct directed edge with its number of listings."""
    listed = appearances.select(F.col("hero_id").alias("src"),
                                F.explode("neighbors").alias("dst"))
    return listed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_listed"))


def vertices(appearances: DataFrame) -> DataFrame:
    """(hero_id): every id seen as a line's vertex or as a neighbour."""
    own = appearances.select("hero_id")
    seen = appearances.select(F.explode("neighbors").alias("hero_id"))
    return own.unionByName(seen).distinct()


def degrees(appearances: DataFrame) -> DataFrame:
    """(hero_id, degree): neighbour entries summed over all of a vertex's lines."""
    return appearances.groupBy("hero_id").agg(
        F.sum(F.coalesce(F.size("neighbors"), F.lit(0))).cast("bigint").alias("degree"))


def adjacency(edges: DataFrame, with_counts: bool = False) -> DataFrame:
    """The edge table, checkpointed once per search so levels do not recompute it.

    It keeps the balanced (src, dst) partitioning of its aggregation rather than being
    clustered by ``src``: a hub's out-edges then spread over many partitions. Each level
    joins the frontier on ``src``, and only a frontier too large to broadcast shuffles the edges.
    """
    cols = ["src", "dst", "n_listed"] if with_counts else ["src", "dst"]
    return edges.select(*cols).checkpoint(eager=True)


@dataclass
class Traversal:
    """Result of a breadth-first search: one checkpointed frontier table per level."""

    levels: list[DataFrame]

    def distances(self) -> DataFrame:
        """(hero_id, distance) for every reached vertex."""
        out = self.levels[0]
        for level in self.levels[1:]:
            out = out.unionByName(level)
        return out


def _frontier_df(ids: DataFrame, depth: int) -> DataFrame:
    return ids.select(F.col("hero_id").cast("bigint"), F.lit(depth).cast("int").alias("distance"))


def counted(frontier: DataFrame, vertices: int) -> DataFrame:
    """Mark a frontier of so many vertices for broadcasting if that is safe, so that the edges stay where they are."""
    return F.broadcast(frontier) if vertices <= BROADCAST_VERTICES else frontier


def bfs(edges: DataFrame, source: int, max_depth: int = MAX_DEPTH) -> Traversal:
    """Breadth-first search along directed edges (src, dst) from ``source``."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = adjacency(edges)
    start = spark.createDataFrame([(source,)], "hero_id long")
    levels = [_frontier_df(start, 0)]
    visited = levels[0].select("hero_id")
    frontier = counted(levels[0], 1)
    for depth in range(1, max_depth + 1):
        reached = (frontier.join(links, frontier["hero_id"] == links["src"])
                   .select(F.col("dst").alias("hero_id")).distinct()
                   .join(visited, "hero_id", "left_anti"))
        nxt = _frontier_df(reached, depth).checkpoint(eager=True)
        found = nxt.count()
        if not found:
            break
        levels.append(nxt)
        visited = visited.unionByName(nxt.select("hero_id"))
        frontier = counted(nxt, found)
    return Traversal(levels)


def degrees_of_separation(edges: DataFrame, source: int, target: int,
                          max_depth: int = MAX_DEPTH) -> tuple[int | None, int]:
    """(distance, directions) from ``source`` to ``target``.

    ``directions`` counts the listings of edges into the target from the vertices one
    level before it (frontier edges, not shortest paths). The search stops at the first
    level that reaches the target or when the frontier is empty.
    """
    if source == target:
        return 0, 0
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = adjacency(edges, with_counts=True)
    into_target = links.where(F.col("dst") == target).select("src", "n_listed")
    links = links.select("src", "dst")
    visited = spark.createDataFrame([(source,)], "hero_id long")
    frontier = counted(visited, 1)
    for depth in range(1, max_depth + 1):
        hits = (frontier.join(into_target, frontier["hero_id"] == into_target["src"])
                .agg(F.sum("n_listed").alias("h")).first()["h"])
        if hits:
            return depth, int(hits)
        nxt = (frontier.join(links, frontier["hero_id"] == links["src"])
               .select(F.col("dst").alias("hero_id")).distinct()
               .join(visited, "hero_id", "left_anti")
               .checkpoint(eager=True))
        found = nxt.count()
        if not found:
            break
        visited = visited.unionByName(nxt)
        frontier = counted(nxt, found)
    return None, 0


def level_stats(distances: DataFrame, degree: DataFrame) -> DataFrame:
    """(level, frontier_size, edges_expanded) per BFS level."""
    joined = distances.join(degree, "hero_id", "left")
    return (joined.groupBy(F.col("distance").alias("level"))
            .agg(F.count(F.lit(1)).alias("frontier_size"),
                 F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("edges_expanded"))
            .orderBy("level"))


def partner_pairs(appearances: DataFrame) -> DataFrame:
    """(a, b) with a < b: each pair of different vertices linked in either direction, once."""
    links = appearances.select("hero_id", F.explode("neighbors").alias("other"))
    return (links.where(F.col("hero_id") != F.col("other"))
            .select(F.least("hero_id", "other").alias("a"), F.greatest("hero_id", "other").alias("b"))
            .distinct())


def triangles(pairs: DataFrame) -> DataFrame:
    """(u, v, w): each triangle of an undirected graph given as distinct pairs (a, b), once.

    Every link points from the vertex with fewer links to the one with more (ties: the larger id).
    A hub then has few outgoing links, at most the square root of twice their total number, so
    pairing each vertex's outgoing links stays small however skewed the graph is.
    """
    degree = (pairs.select(F.explode(F.array("a", "b")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    place = F.struct("n", "id")
    ends = (pairs.join(degree.select(F.col("id").alias("a"), place.alias("x")), "a")
            .join(degree.select(F.col("id").alias("b"), place.alias("y")), "b"))
    links = adjacency(ends.select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")))
    wedges = (links.select(F.col("src").alias("u"), F.col("dst").alias("v"))
              .join(links.select(F.col("src").alias("u"), F.col("dst").alias("w")), "u")
              .where(F.col("v") < F.col("w")))
    closing = links.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    return wedges.join(closing, ["v", "w"]).select(*[F.col(f"{c}.id").alias(c) for c in "uvw"])
