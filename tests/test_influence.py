"""Influence scores against the solution of their equations."""

import numpy as np
import pytest

from cinder.operators.graph import edge_listings, vertices
from cinder.operators.influence import pagerank
from cinder.operators import influence
from cinder.plans import heroes


def solution(ids, links, damping=0.85):
    """Solve r = (1 - d) / N + d * (share of vertices without links / N + what arrives over links)."""
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    step = np.zeros((n, n))
    for a, b in links:
        step[place[b], place[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


def scores(spark, ids, links):
    return {r.id: r.influence for r in pagerank(spark.createDataFrame([(i,) for i in ids], "id long"),
                                                spark.createDataFrame(links, "src long, dst long")).collect()}


@pytest.mark.parametrize("links", [
    [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (6, 7)],  # a ring, a loop and vertices without links of their own
    [(1, 2), (2, 1)],                                   # nothing but back and forth
    [(1, i) for i in range(2, 9)],                      # all walks end after one link
    [],
])
def test_small_graphs(spark, monkeypatch, links):
    monkeypatch.setattr(influence, "BLOCK_LINKS", 2)
    ids = range(1, 9)
    assert scores(spark, ids, links) == pytest.approx(solution(ids, links), rel=1e-3)


def test_heroes(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/appearances.parquet")
    ids = sorted(r.hero_id for r in vertices(table).collect())
    links = [(r.src, r.dst) for r in edge_listings(table).collect()]
    found = heroes.hero_influence(spark, sf_small).toPandas()
    assert list(found.columns) == ["hero_id", "influence", "name"]
    assert found.influence.sum() == pytest.approx(1)
    assert dict(zip(found.hero_id, found.influence)) == pytest.approx(solution(ids, links), rel=1e-3)
