"""Neighbours, whitening and fill-in-middle texts against brute-force versions, on rows made up for these tests."""

import hashlib
import math

import numpy as np
import pytest

from cinder.llm import infill, neighbours, whitening

VECTOR_ROWS = "embedding array<float>, vec_id long, score string, n int"
random = np.random.default_rng(3)


def vector_table(spark, vectors, parts=3):
    rows = [(None if v is None else [None if x is None else float(x) for x in v], i, "clash", 1) for i, v in vectors]
    return spark.createDataFrame(rows, VECTOR_ROWS).repartition(parts)


def odd_vectors():
    groups = random.normal(size=(12, 8))
    good = [np.float32(groups[i % 12] + random.normal(size=8) / 3) for i in range(500)]
    good += [good[0]] * 120 + [np.float32([1, 2, 3])]  # a frequent vector, and one that is too short
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    return list(enumerate(good + odd))


def true_neighbours(vectors, query_ids, k):
    usable = {}
    for i, v in vectors:
        if v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            usable[i] = np.pad(np.array(v, float), (0, 8 - len(v)))
    ids, matrix = np.array(list(usable)), np.stack(list(usable.values()))
    for q in query_ids & usable.keys():
        scores = (matrix * usable[q]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        yield from ((int(q), rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(best, 1))


def test_all_leaves_give_the_true_neighbours(spark):
    vectors = odd_vectors()
    table = vector_table(spark, vectors)
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=20, recall=1.0).collect()
    expected = {row[:3]: row[3] for row in true_neighbours(vectors, set(range(0, len(vectors), 5)), 20)}
    assert {(r.query_id, r["rank"], r.vec_id): r.score for r in found} == pytest.approx(expected, rel=1e-12)


def test_neighbours_reach_the_recall_asked_for(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 300)
    vectors = [(i, np.float32(random.normal(size=8))) for i in range(3000)]
    table = vector_table(spark, vectors)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()}
    true = {(q, v) for q, _, v, _ in true_neighbours(vectors, set(range(0, 3000, 20)), 20)}
    assert len(found) == len(true) == 3000
    assert 0.9 <= len(found & true) / len(true) < 1


def test_neighbours_of_few_or_no_vectors(spark):
    table = vector_table(spark, [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, None)], 1)
    found = neighbours.nearest(table, table).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.nearest(table.limit(0), table).count() == neighbours.nearest(table, table.limit(0)).count() == 0


def test_whitening_matches_numpy(spark):
    vectors = odd_vectors()
    got = whitening.whiten(vector_table(spark, vectors), components=5).toPandas()
    kept = {i: np.pad(np.array(v, float), (0, 8 - len(v))) for i, v in vectors
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    x = np.floor(64 * np.stack(list(kept.values()))).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T - 1e6, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and len(got) == 5 * len(kept)
    first = got[got.component == 1].set_index("vec_id").loc[list(kept)]
    assert [int(d) for d in first.deviation] == ((n * x - total) ** 2).sum(axis=1).tolist()
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(kept)].to_numpy()
    np.testing.assert_allclose(np.abs(white), np.abs((x - total / n) @ axes[:, :5] / np.sqrt(variance[:5])), atol=1e-8)
    np.testing.assert_allclose(np.sort(got.explained.unique()), np.sort(variance[:5] / variance.sum()), rtol=1e-9)


def test_whitening_of_large_entries_and_of_tables_without_variance(spark):
    vectors = [(i, [1e12 * i, float(i * i)]) for i in range(6)]
    got = whitening.whiten(vector_table(spark, vectors, 2)).toPandas()
    x = [[int(64 * np.float32(1e12 * i)) + 10**6, 64 * i * i + 10**6] for i in range(6)]
    sums = [sum(column) for column in zip(*x)]
    expected = {i: sum((6 * value - s) ** 2 for value, s in zip(row, sums)) for i, row in enumerate(x)}
    assert {int(r.vec_id): int(r.deviation) for r in got.itertuples()} == expected
    same = vector_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


TEXTS = [None, "", "a", "né 東京 😀 tail", "has <M> inside", "word " * 40_000, "same", "same", *map(str, range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("clash", None if i == 2 else i // 2 * 2, text, -1) for i, text in enumerate(TEXTS)]  # ids repeat
    return spark.createDataFrame(rows, "form string, doc_id long, text string, place int").repartition(4)


def outputs(doc_id, text):
    text, sha = text or "", lambda t: hashlib.sha256(t.encode()).hexdigest()
    numbers = [int(sha(f"1:{'' if doc_id is None else doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<M>" in text or numbers[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    a, b = sorted(x % (len(text) + 1) for x in numbers[:2])
    prefix, suffix, middle = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    form = "spm" if numbers[3] % 100 < 20 else "psm"
    output = (suffix + prefix if form == "spm" else prefix + suffix) + middle
    return doc_id, len(text), form, a, b - a, sha(output), sha(text)


def test_infill_outputs_and_restored_texts(docs):
    found = [tuple(r) for r in infill.output_digests(docs).collect()]
    expected = [outputs(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {form for _, _, form, *_ in found} == {"plain", "psm", "spm"}
    assert infill.output_digests(docs.limit(0)).count() == 0


def test_long_texts_travel_in_small_pieces_and_come_back(docs):
    long = docs.where("length(text) > 100000")
    pieces = infill.fill_in_middle(long, plain=0).collect()
    assert len(pieces) > 6 and max(len(p.piece) for p in pieces) <= infill.UNIT + 3
    text = "".join(p.piece for p in infill.restored(infill.fill_in_middle(long, plain=0)).collect() if p.place >= 0)
    assert text == long.first().text
