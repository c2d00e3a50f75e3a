from pyspark.sql import functions as F

from cinder.operators import graph
from cinder.plans import heroes

# made-up adjacency lines of the small case: repeated neighbours and a vertex with none
LINES = [(1, [2, 3]), (2, [1, 4]), (3, [1, 4]), (4, [2, 3]), (4, [5]), (5, [4]), (6, [])]


def _app(spark, lines):
    return spark.createDataFrame(lines, "hero_id long, neighbors array<long>")


def test_small_degrees_and_bfs(spark):
    app = _app(spark, LINES)
    deg = {r.hero_id: r.degree for r in graph.degrees(app).collect()}
    assert deg == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}
    edges = graph.edge_listings(app)
    dist = {r.hero_id: r.distance for r in graph.bfs(edges, 1).distances().collect()}
    assert dist == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert graph.degrees_of_separation(edges, 1, 4) == (2, 2)
    assert graph.degrees_of_separation(edges, 1, 5) == (3, 1)
    assert graph.degrees_of_separation(edges, 1, 6) == (None, 0)
    assert graph.degrees_of_separation(edges, 1, 1) == (0, 0)
    stats = [tuple(r) for r in graph.level_stats(graph.bfs(edges, 1).distances(),
                                                  graph.degrees(app)).collect()]
    assert stats == [(0, 1, 2), (1, 2, 4), (2, 1, 3), (3, 1, 1)]


def test_small_tie_and_repeats(spark):
    app = _app(spark, LINES + [(5, [6, 6])])
    from cinder.operators.relational import arg_max
    best = arg_max(graph.degrees(app), "degree", "hero_id").first()
    assert (best.hero_id, best.degree) == (5, 3)
    assert graph.degrees_of_separation(graph.edge_listings(app), 1, 6) == (4, 2)


def test_graph_jobs_match_sql(compare):
    compare(heroes.ingest_hero_graph, heroes.INGEST_HERO_GRAPH_SQL)
    compare(heroes.hero_names, heroes.HERO_NAMES_SQL)
    compare(heroes.hero_degrees, heroes.HERO_DEGREES_SQL)
    compare(heroes.most_popular_hero, heroes.MOST_POPULAR_HERO_SQL)


def test_bfs_jobs_match_sql(compare):
    got = compare(heroes.bfs_distances, heroes.BFS_DISTANCES_SQL)
    assert got["distance"].max() >= 3
    compare(heroes.bfs_level_stats, heroes.BFS_LEVEL_STATS_SQL, ordered=True)
    got = compare(heroes.degrees_of_separation, heroes.DEGREES_OF_SEPARATION_SQL)
    assert got["distance"].iloc[0] == 5


def test_bfs_law(spark, sf_small):
    edges = graph.edge_listings(spark.read.parquet(f"{sf_small}/appearances.parquet"))
    dist = graph.bfs(edges, heroes.SOURCE_HERO).distances()
    a, b = dist.alias("a"), dist.alias("b")
    bad = (edges.join(a, F.col("src") == F.col("a.hero_id"))
           .join(b, F.col("dst") == F.col("b.hero_id"))
           .where(F.col("b.distance") > F.col("a.distance") + 1))
    assert bad.count() == 0


def test_least_connected(compare, spark):
    got = compare(heroes.least_connected_heroes, heroes.LEAST_CONNECTED_HEROES_SQL, ordered=True)
    assert len(got) >= 1 and got["degree"].nunique() == 1


def test_searches_with_frontiers_too_large_to_broadcast(compare, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_VERTICES", 3)
    compare(heroes.bfs_distances, heroes.BFS_DISTANCES_SQL)
    compare(heroes.degrees_of_separation, heroes.DEGREES_OF_SEPARATION_SQL)
