"""Nearest vectors by inner product, through a hierarchical k-means tree.

1. The tree is fitted on a sample of about ``SAMPLE_VALUES`` numbers, so it has the same size for any table.
   Every vector of the table belongs to the leaf that it reaches by always taking the nearest centre.
2. A query visits leaves best bin first: a priority queue holds the branches seen so far, and the one whose
   centre points most in the query's direction is opened next.
3. How many leaves that takes is measured, not guessed: ``TRIAL_QUERIES`` vectors are compared with the whole
   table, and visits widen until the wanted share of their true neighbours lies in the leaves visited.
4. Vectors and queries travel in blocks to the branch below the root that they share. Tables too large for one task
   a branch are dealt over several ``parts``. Each task keeps only the best candidates of a query.

Vectors in high dimensions without clear groups need many leaves; the share of the table that a query reads then
stays the same as the table grows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cinder.llm.tables import read_table
from cinder.llm.vectors import dense, width
from cinder.operators.ranking import top_k_per_group

NEIGHBOURS = 20
RECALL = 0.93
SAMPLE_VALUES = 1 << 20
TRIAL_QUERIES = 256
BRANCHES = 8
LEAF_VECTORS = 16
PART_VECTORS = 1 << 19
BLOCK_QUERIES = 512


@dataclass
class Tree:
    """Centres of all nodes, the children of each, and the number of each leaf (-1 for inner nodes)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    branch_of_leaf: list[int] = field(default_factory=list)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int64)
        below = [(0, np.arange(len(vectors)))]
        while below:
            node, rows = below.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = nearest_centre(vectors[rows], np.stack([self.centres[c] for c in self.children[node]]))
                below += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def visits(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """The first ``limit`` leaves of each query, best bin first."""
        centres = np.stack(self.centres)
        directions = centres / np.maximum(np.linalg.norm(centres, axis=1), 1e-300)[:, None]
        order = np.empty((len(queries), min(limit, len(self.branch_of_leaf))), np.int64)
        for i, merit in enumerate((-queries @ directions.T).tolist()):
            queue, seen = [(0.0, 0)], 0
            while seen < order.shape[1]:
                node = heapq.heappop(queue)[1]
                if self.leaf[node] >= 0:
                    order[i, seen] = self.leaf[node]
                    seen += 1
                for child in self.children[node]:
                    heapq.heappush(queue, (merit[child], child))
        return order


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, seed: int = 7, turns: int = 6) -> Tree:
    """Split the distinct vectors of a sample by k-means until each group has at most ``LEAF_VECTORS``."""
    tree, random = Tree(), np.random.default_rng(seed)

    def grow(vectors: np.ndarray, branch: int, depth: int) -> int:
        node = len(tree.centres)
        tree.centres.append(vectors.mean(axis=0) if len(vectors) else np.zeros(sample.shape[1]))
        tree.children.append([])
        tree.leaf.append(-1)
        if len(vectors) > LEAF_VECTORS:
            centres = vectors[random.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
            for _ in range(turns):
                nearest = nearest_centre(vectors, centres)
                centres = np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
            groups = nearest_centre(vectors, centres)
            if len(np.unique(groups)) > 1:
                for turn, i in enumerate(np.unique(groups)):
                    tree.children[node].append(grow(vectors[groups == i], branch if depth else turn, depth + 1))
                return node
        tree.leaf[node] = len(tree.branch_of_leaf)
        tree.branch_of_leaf.append(branch)
        return node

    grow(np.unique(sample, axis=0), 0, 0)
    return tree


def best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query row, id, score) of each query, ties to the smaller id, without its own id.

    ``scores`` may be off by rounding, so all vectors close to the best are scored again one by one: equal
    vectors get equal scores.
    """
    if scores.shape[1] > k + 1:
        least = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)]
    else:
        least = np.full(len(scores), -np.inf)
    slack = 1e-12 * np.abs(np.where(np.isfinite(scores), scores, 0)).max(axis=1, initial=1.0)
    row, column = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
    exact = (queries[row] * vectors[column]).sum(axis=1)
    found = ids[column]
    other = found != own[row]
    row, found, exact = row[other], found[other], exact[other]
    order = np.lexsort((found, -exact, row))
    row, found, exact = row[order], found[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], found[place < k], exact[place < k]


CANDIDATE_TYPE = "query_id long, vec_id long, score double"


def candidates(query_ids: np.ndarray, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row], pa.int64()), pa.array(ids, pa.int64()),
                                       pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def read_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch (vec_id, embedding), without unusable and zero vectors."""
    rows, vectors = dense(batch.column(1), size)
    some = vectors.any(axis=1)
    return batch.column(0).to_numpy(zero_copy_only=False)[rows[some]].astype(np.int64), vectors[some]


def without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Drop copies of a vector that no query can have among its ``k`` nearest, as k + 1 smaller ids hold the same."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))
    _, which = np.unique(whole.ravel(), return_inverse=True)
    order = np.lexsort((ids, which))
    stays = order[np.arange(len(ids)) - np.searchsorted(which[order], which[order]) <= k]
    return ids[stays], vectors[stays]


def nearest_exactly(table: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a few queries, which every task holds: query_id, rank, vec_id, score, embedding."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = without_spare_copies(*read_vectors(batch, queries.shape[1]), k)
            yield candidates(query_ids, *best(queries @ vectors.T, queries, vectors, ids, query_ids, k))

    found = table.mapInArrow(compare, CANDIDATE_TYPE).distinct()
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def leaf_visits(tree: Tree, table: DataFrame, trial_ids: np.ndarray, trials: np.ndarray, recall: float, k: int) -> int:
    """How many leaves a query must visit so that ``recall`` of the trial queries' true neighbours are in them."""
    everything = len(tree.branch_of_leaf)
    if not len(trials):
        return everything
    true = nearest_exactly(table, trial_ids, trials, k).select("query_id", "vec_id")
    near = true.join(table, "vec_id").select("query_id", "embedding").toArrow()  # at most k for each trial query
    rows, vectors = dense(near["embedding"].combine_chunks(), trials.shape[1])
    if not len(rows):
        return everything
    place = np.argsort(tree.visits(trials, everything), axis=1)  # turn at which each leaf is visited
    position = np.argsort(trial_ids)
    query = position[np.searchsorted(trial_ids, near["query_id"].to_numpy()[rows], sorter=position)]
    turns = np.sort(place[query, tree.assign(vectors)])
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1


def nearest(table: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding. A query's own id is never among its neighbours. Ties go to the smaller id;
    a repeated id counts once, with its best score. Rows without an id and vectors that are null, zero or hold a
    null or non-finite component take no part; shorter vectors count as filled up with zeros.
    """
    table, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
                      for t in (table, queries))
    size = width(table.select("embedding").unionAll(queries.select("embedding")), "embedding")
    rows = table.count()
    kept_as = np.float32 if table.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def sample(source: DataFrame, total: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        # a row's hash decides, so the same rows are drawn at any partitioning
        share = min(1.0, wanted / max(total, 1))
        drawn = source.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow()
        return read_vectors(pa.RecordBatch.from_arrays([c.combine_chunks() for c in drawn.columns], drawn.schema.names), size)

    tree = fit_tree(sample(table, rows, SAMPLE_VALUES // max(size, 1))[1])
    trial_ids, trials = sample(queries, queries.count(), TRIAL_QUERIES)
    limit = leaf_visits(tree, table, trial_ids, trials, recall, k)
    branch_of = np.array(tree.branch_of_leaf)
    parts = -(-rows // PART_VECTORS)

    def pack(ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray) -> tuple[bytes, bytes, bytes]:
        return ids.tobytes(), vectors.astype(kept_as).tobytes(), leaves.tobytes()

    def unpack(vectors: bytes) -> np.ndarray:
        return np.frombuffer(vectors, kept_as).reshape(-1, size).astype(np.float64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = without_spare_copies(*read_vectors(batch, size), k)
            leaves = tree.assign(vectors)
            order = np.argsort(leaves, kind="stable")
            ids, vectors, leaves = ids[order], vectors[order], leaves[order]
            blocks = [(int(b), int(ids[at][0] % parts), *pack(ids[at], vectors[at], leaves[at]))
                      for b in np.unique(branch_of[leaves]) for at in [np.flatnonzero(branch_of[leaves] == b)]]
            yield pa.RecordBatch.from_pylist([dict(zip(names, block)) for block in blocks], schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_vectors = read_vectors(batch, size)
            for start in range(0, len(all_ids), BLOCK_QUERIES):
                ids, vectors = all_ids[start:start + BLOCK_QUERIES], all_vectors[start:start + BLOCK_QUERIES]
                visited = np.zeros((len(ids), len(branch_of)), bool)
                np.put_along_axis(visited, tree.visits(vectors, limit), True, axis=1)
                blocks = []
                for b in np.unique(branch_of):
                    inside = visited & (branch_of == b)
                    at = np.flatnonzero(inside.any(axis=1))
                    if len(at):
                        block = pack(ids[at], vectors[at], np.packbits(inside[at], axis=1))
                        blocks += [(int(b), part, *block) for part in range(parts)]
                yield pa.RecordBatch.from_pylist([dict(zip(names, block)) for block in blocks], schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kept = None, []

        def merged() -> pa.RecordBatch:
            row, ids, scores = (np.concatenate(x) for x in zip(*kept))
            order = np.lexsort((ids, -scores, row))
            row, ids, scores = row[order], ids[order], scores[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            return candidates(held[0], row[first], ids[first], scores[first])

        for batch in batches:
            for q_ids, q_vectors, q_leaves, ids, vectors, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids, leaves = (np.frombuffer(x, np.int64) for x in (q_ids, ids, leaves))
                if held is None or not np.array_equal(held[0], q_ids):
                    if kept:
                        yield merged()
                    bits = np.unpackbits(np.frombuffer(q_leaves, np.uint8).reshape(len(q_ids), -1), axis=1)
                    held, kept = (q_ids, unpack(q_vectors), bits.view(bool)), []
                vectors = unpack(vectors)
                scores = held[1] @ vectors.T
                scores[~held[2][:, leaves]] = -np.inf
                kept.append(best(scores, held[1], vectors, ids, q_ids, k))
        if kept:
            yield merged()

    names = ["branch", "part", "ids", "vectors", "leaves"]
    schema = pa.schema(list(zip(names, [pa.int32(), pa.int32(), *[pa.binary()] * 3])))
    block_type = "branch int, part int, ids binary, vectors binary, leaves binary"
    sent = queries.mapInArrow(send, block_type).withColumnsRenamed({n: f"q_{n}" for n in names[2:]})
    met = sent.join(table.mapInArrow(place, block_type), ["branch", "part"])
    found = (met.select("q_ids", "q_vectors", "q_leaves", "ids", "vectors", "leaves")
             .mapInArrow(search, CANDIDATE_TYPE).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest(table, table.where("vec_id % 20 = 0"))
