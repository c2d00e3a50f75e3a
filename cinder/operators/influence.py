"""PageRank of a directed graph, to a stated accuracy.

A vertex's influence is the chance that a walker is there who follows a random link with probability ``damping``, and
else, or where no link leads on, goes to a random vertex. Up to one factor for all vertices this is the solution x of
x = 1 + A x, where A passes on ``damping`` of a vertex's value, in equal parts, over its links.

Summing 1 + A 1 + A A 1 + ... would take some 60 rounds over the links. Instead the terms of every ``ROUNDS`` rounds are
combined with the weights that leave the least error in the equation (least squares; the driver solves for these few
weights), and the next rounds start from the error that is left. If that is at most e everywhere, x is right to within
the share e at every vertex, since the true x is what A makes of 1, and the error is at most e times 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 0.001
ROUNDS = 6
BLOCK_LINKS = 100_000


def _blocks() -> Column:
    """Into how many blocks a vertex's links are cut, so that no hub is the work of one task."""
    return F.ceil(F.col("n_out") / BLOCK_LINKS)


def pagerank(vertices: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(id, influence): positive values that sum to 1, each within the share ``tolerance`` of the exact one.

    ``vertices`` has one row per id, ``links`` one row per distinct pair (src, dst) of them.
    """
    checkpoint_root(vertices.sparkSession)
    n_out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"))
    state = vertices.join(n_out, "id", "left").select(
        "id", F.coalesce("n_out", F.lit(0)).alias("n_out"), F.lit(0.0).alias("total"),
        F.array(F.lit(1.0)).alias("terms")).checkpoint(eager=True)
    block = F.pmod(F.xxhash64("dst"), _blocks()).alias("block")
    blocked = (links.join(state.select(F.col("id").alias("src"), "n_out"), "src").select("src", block, "dst")
               .checkpoint(eager=True))

    error = 1.0
    while error and 2 * error / (1 - min(error, 0.5)) > tolerance:  # scaling to the sum 1 can double an error
        for _ in range(ROUNDS):
            state = _next_term(state, blocked, damping)
        state = state.checkpoint(eager=True)
        weights = _best_weights(state, damping)
        terms = [F.col("terms")[i] for i in range(ROUNDS + 1)]
        total, left = F.col("total"), terms[0]
        for weight, term, following in zip(weights, terms, terms[1:]):
            total, left = total + F.lit(weight) * term, left - F.lit(weight) * (term - following)
        state = state.select("id", "n_out", total.alias("total"), F.array(left).alias("terms"))
        error = state.agg(F.max(F.abs(F.col("terms")[0]))).first()[0]
    whole = state.agg(F.sum("total").alias("whole"))
    return state.join(F.broadcast(whole)).select("id", (F.col("total") / F.col("whole")).alias("influence"))


def _best_weights(state: DataFrame, damping: float) -> list[float]:
    """Weights w of all terms t but the last that make t[0] - sum of w[i] * (t[i] - t[i + 1]) small."""
    pairs = [(i, j) for i in range(ROUNDS + 1) for j in range(i + 1)]
    sums = state.agg(*[F.sum(F.col("terms")[i] * F.col("terms")[j]) for i, j in pairs]).first()
    products = np.zeros((ROUNDS + 1, ROUNDS + 1))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    steps = np.eye(ROUNDS, ROUNDS + 1) - np.eye(ROUNDS, ROUNDS + 1, 1)
    matrix, wanted = steps @ products @ steps.T, steps @ products[0]
    scale = np.sqrt(np.diag(matrix)).clip(1e-100)
    weights = np.linalg.lstsq(matrix / np.outer(scale, scale), wanted / scale, rcond=1e-13)[0] / scale
    left = products[0, 0] - weights @ wanted
    # the plain sum always gets nearer in the end; it is the way on should the weights gain less
    return weights.tolist() if left < damping ** (2 * ROUNDS) * products[0, 0] else [1.0] * ROUNDS


def _next_term(state: DataFrame, blocked: DataFrame, damping: float) -> DataFrame:
    """Append to ``terms`` what the links make of the last one.

    Each vertex sends a row to every block of its links, and one to itself (block -1) that keeps what it has. So the
    state is read once a round, and several rounds make a plan that grows no faster than their number. The rounds of a
    plan share one shuffle of the links.
    """
    kept = F.struct(F.lit(-1).cast("long").alias("block"), F.lit(0.0).alias("share"))
    share = F.lit(damping) * F.element_at("terms", -1) / F.col("n_out")
    sent = F.transform(F.sequence(F.lit(1).cast("long"), _blocks()),
                       lambda b: F.struct((b - 1).alias("block"), share.alias("share")))
    out = F.explode(F.concat(F.array(kept), F.when(F.col("n_out") > 0, sent).otherwise(F.array())))
    rows = state.withColumns({"src": F.col("id"), "out": out}).select("*", "out.*")
    own = F.col("block") == -1
    return (rows.join(blocked, ["src", "block"], "left").where(own | F.col("dst").isNotNull())  # a block may be empty
            .groupBy(F.when(own, F.col("id")).otherwise(F.col("dst")).alias("id"))
            .agg(*[F.max(F.when(own, F.col(c))).alias(c) for c in ("n_out", "total", "terms")], F.sum("share").alias("new"))
            .select("id", "n_out", "total", F.concat("terms", F.array("new")).alias("terms")))
