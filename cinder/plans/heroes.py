"""Co-appearance graph jobs: ingestion, names, degrees and breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinder.operators import graph
from cinder.operators.dimensions import attach, hero_names as _hero_names
from cinder.operators.influence import pagerank
from cinder.operators.relational import arg_max
from cinder.session import work_path
from cinder.sources.sinks import write_and_reload, write_table
from cinder.sources.tables import read_table

SOURCE_HERO = 1
TARGET_HERO = 1200
MAX_DEPTH = graph.MAX_DEPTH

_EDGES = "SELECT DISTINCT hero_id AS src, unnest(neighbors) AS dst FROM appearances"
_DEGREES = ("SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree "
            "FROM appearances GROUP BY hero_id")
_NAMES = ("SELECT hero_id, min(nullif(trim(name), '')) AS name FROM heroes GROUP BY hero_id")
_DISTANCES = f"""
walk AS (SELECT {SOURCE_HERO}::BIGINT AS v, 0 AS d
      UNION SELECT e.dst, r.d + 1 FROM walk r JOIN ({_EDGES}) e ON e.src = r.v
      WHERE r.d < {MAX_DEPTH}),
dist AS (SELECT v AS hero_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY v)
"""


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_listings(read_table(spark, data_dir, "appearances"))


def ingest_hero_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Write the directed edge table (with listing counts) and the vertex table."""
    appearances = read_table(spark, data_dir, "appearances")
    base = out_dir or work_path(spark, "hero_graph")
    write_table(graph.vertices(appearances), f"{base}/vertices")
    return write_and_reload(graph.edge_listings(appearances), f"{base}/edges")


INGEST_HERO_GRAPH_SQL = """
SELECT src, dst, count(*) AS n_listed
FROM (SELECT hero_id AS src, unnest(neighbors) AS dst FROM appearances) GROUP BY src, dst
"""


def hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per hero id: least trimmed non-empty name."""
    return _hero_names(read_table(spark, data_dir, "heroes"))


HERO_NAMES_SQL = _NAMES


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries per hero over all its lines."""
    return graph.degrees(read_table(spark, data_dir, "appearances"))


HERO_DEGREES_SQL = _DEGREES


def most_popular_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero with the largest degree (ties: larger id), with name and degree."""
    best = arg_max(hero_degrees(spark, data_dir), "degree", "hero_id")
    names = hero_names(spark, data_dir)
    return attach(best, names, "hero_id").select("hero_id", "name", "degree")


MOST_POPULAR_HERO_SQL = f"""
WITH g AS ({_DEGREES}), n AS ({_NAMES}),
b AS (SELECT * FROM g ORDER BY degree DESC, hero_id DESC LIMIT 1)
SELECT b.hero_id, n.name, b.degree FROM b LEFT JOIN n USING (hero_id)
"""


def bfs_distances(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO,
                  max_depth: int = MAX_DEPTH) -> DataFrame:
    """Distance from ``source`` to every hero reachable within ``max_depth`` links."""
    return graph.bfs(_edges(spark, data_dir), source, max_depth).distances()


BFS_DISTANCES_SQL = ("WITH RECURSIVE " + _DISTANCES + "SELECT hero_id, distance FROM dist")


def bfs_level_stats(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO,
                    max_depth: int = MAX_DEPTH) -> DataFrame:
    """Per BFS level: vertices first reached there and the neighbour entries they hold."""
    distances = bfs_distances(spark, data_dir, source, max_depth)
    return graph.level_stats(distances, hero_degrees(spark, data_dir))


BFS_LEVEL_STATS_SQL = ("WITH RECURSIVE " + _DISTANCES + f""",
g AS ({_DEGREES})
SELECT distance AS level, count(*) AS frontier_size,
       CAST(coalesce(sum(g.degree), 0) AS BIGINT) AS edges_expanded
FROM dist LEFT JOIN g USING (hero_id) GROUP BY distance ORDER BY level
""")


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO,
                          target: int = TARGET_HERO, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row: links from source to target (NULL if beyond reach) and the number of
    frontier edge listings that first reach the target."""
    distance, directions = graph.degrees_of_separation(_edges(spark, data_dir), source, target,
                                                       max_depth)
    schema = T.StructType([T.StructField("distance", T.IntegerType()),
                           T.StructField("directions", T.LongType())])
    return spark.createDataFrame([(distance, directions)], schema)


DEGREES_OF_SEPARATION_SQL = ("WITH RECURSIVE " + _DISTANCES + f""",
e AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM appearances),
t AS (SELECT distance FROM dist WHERE hero_id = {TARGET_HERO})
SELECT (SELECT distance FROM t) AS distance,
       CAST(coalesce((SELECT count(*) FROM e JOIN dist ON dist.hero_id = e.src
                      WHERE e.dst = {TARGET_HERO}
                        AND dist.distance = (SELECT distance FROM t) - 1), 0) AS BIGINT)
         AS directions
""")


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero whose degree equals the smallest degree among heroes with lines, with
    name; ordered by id. Ties are all kept: the minimum is one aggregate, then a filter."""
    degree = hero_degrees(spark, data_dir)
    least = degree.agg(F.min("degree").alias("_least"))
    lowest = degree.join(least, degree["degree"] == least["_least"]).select("hero_id", "degree")
    return (attach(lowest, hero_names(spark, data_dir), "hero_id")
            .select("hero_id", "name", "degree").orderBy("hero_id"))


LEAST_CONNECTED_HEROES_SQL = f"""
WITH g AS ({_DEGREES}), n AS ({_NAMES})
SELECT g.hero_id, n.name, g.degree FROM g LEFT JOIN n USING (hero_id)
WHERE g.degree = (SELECT min(degree) FROM g) ORDER BY g.hero_id
"""


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hero, how many pairs of its partners are partners of each other, as a count and a share."""
    appearances = read_table(spark, data_dir, "appearances")
    pairs = graph.partner_pairs(appearances).checkpoint(eager=True)
    partners = (pairs.select(F.explode(F.array("a", "b")).alias("hero_id"))
                .groupBy("hero_id").agg(F.count(F.lit(1)).alias("n_partners")))
    closed = (graph.triangles(pairs).select(F.explode(F.array("u", "v", "w")).alias("hero_id"))
              .groupBy("hero_id").agg(F.count(F.lit(1)).alias("n_triangles")))
    n, t = (F.coalesce(c, F.lit(0)) for c in ("n_partners", "n_triangles"))
    return (graph.vertices(appearances).join(partners, "hero_id", "left").join(closed, "hero_id", "left")
            .select("hero_id", n.alias("n_partners"), t.alias("n_triangles"),
                    F.when(n > 1, t / (n * (n - 1) / 2)).alias("clustering")))


HERO_CLUSTERING_SQL = """
WITH e AS (SELECT hero_id AS s, unnest(neighbors) AS d FROM appearances),
v AS (SELECT hero_id FROM appearances UNION SELECT d FROM e),
p AS (SELECT s, d FROM e WHERE s <> d UNION SELECT d, s FROM e WHERE s <> d),
n AS (SELECT s AS hero_id, count(*) AS n FROM p GROUP BY s),
t AS (SELECT x.s AS hero_id, count(*) AS t FROM p x JOIN p y ON x.s = y.s AND x.d < y.d
      JOIN p z ON z.s = x.d AND z.d = y.d GROUP BY x.s)
SELECT hero_id, coalesce(n, 0) AS n_partners, coalesce(t, 0) AS n_triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (hero_id) LEFT JOIN t USING (hero_id)
"""


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero's PageRank in the co-appearance network, where links from influential heroes weigh more."""
    appearances = read_table(spark, data_dir, "appearances")
    vertices = graph.vertices(appearances).withColumnRenamed("hero_id", "id")
    scores = pagerank(vertices, graph.edge_listings(appearances).select("src", "dst"))
    return attach(scores.withColumnRenamed("id", "hero_id"), hero_names(spark, data_dir), "hero_id")
