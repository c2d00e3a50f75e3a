"""Whitening of embeddings by a covariance that is exact until its eigenvectors are taken.

Entries become whole numbers first: x = floor(64 * entry) + 1,000,000. The covariance comes from variances alone: for
two dimensions a and b, var(a + b) - var(a) - var(b) is twice their covariance. So the table is read for the sums of
squares of every dimension and of every sum of two, of values centred near their mean. Each batch adds them as whole
numbers, Spark adds the batches as decimals, and the driver gets one number for each pair of dimensions.

Every different vector counts once in these statistics, however many rows repeat it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.components import stored
from cinder.llm.tables import read_table
from cinder.llm.vectors import dense, width

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**53
LEAST_SHARE = 1e-12
WHITENED_TYPE = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                 "identity_error double")


def whole_numbers(table: DataFrame, size: int) -> DataFrame:
    """vec_id and x, the vector as whole numbers, of each row with a usable vector."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = dense(batch.column(1), size)
            x = np.floor(vectors * SCALE).clip(-LARGEST, LARGEST).astype(np.int64) + SHIFT
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)),
                                              pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))], ["vec_id", "x"])

    return table.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, x array<long>")


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a form whose sum of ``terms`` squares is exact: 64-bit if that fits, else Python's integers."""
    top = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if top * top * terms < 1 << 63 else values.astype(object)


def totals(fit: DataFrame, count: int, of_batch: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> list:
    """The ``count`` sums that ``of_batch`` gives for the x of a batch, added over the table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = of_batch(matrix(batch.column(0), size)).tolist()
            number = pa.array(list(map(str, sums))).cast(pa.decimal128(38, 0)) if kind.startswith("decimal") else pa.array(sums)
            yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), number], ["place", "total"])

    found = fit.select("x").mapInArrow(add, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    by_place = {r.place: r.total for r in found.collect()}  # one row for each place
    return [by_place.get(i, 0) for i in range(count)]


def covariance(fit: DataFrame, n: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The covariance of the ``n`` vectors x, the centre taken from each, and n times the mean of what is left."""
    if not n:
        return np.zeros((size, size)), np.zeros(size, np.int64), np.zeros(size, np.int64)
    sums = [int(s) for s in totals(fit, size, lambda x: x.astype(object).sum(axis=0), size, "decimal(38,0)")]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    first, second = np.triu_indices(size)

    def squares(x: np.ndarray) -> np.ndarray:
        y = exact(x - centre, 4 * len(x))
        return np.concatenate([((y[:, a:a + 1] + y[:, a:]) ** 2).sum(axis=0) for a in range(size)])

    # the sum of a dimension with itself stands for its own variance, four times
    spread = [n * int(total) - (rest[a] + rest[b]) ** 2
              for total, a, b in zip(totals(fit, len(first), squares, size, "decimal(38,0)"), first, second)]
    own = [s for s, a, b in zip(spread, first, second) if a == b]
    result = np.zeros((size, size))
    for s, a, b in zip(spread, first.tolist(), second.tolist()):
        cross = 4 * s - own[a] - own[b] if a != b else 2 * s
        result[a, b] = result[b, a] = cross / (8 * n * n)  # Python rounds a quotient of integers once
    return result, centre, np.array(rest, np.int64)


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per row and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``n`` different vectors were fitted. ``deviation`` is the squared distance of n * x from the sum of all x, whole.
    ``whitened`` is the row on that component, scaled to unit variance; ``explained`` the component's share of the
    total variance; ``identity_error`` how far the covariance of all whitened vectors is from the identity.

    Rows whose vector is null or holds a null or non-finite entry are left out; shorter vectors count as filled up
    with zeros, and an entry beyond 2**53 / 64 as that limit. Components without variance are left out, so a table of equal vectors gives no rows.
    """
    size = width(table, "embedding")
    rows = stored(whole_numbers(table, size), "whole-vectors")
    fit = stored(rows.select("x").distinct(), "fitted-vectors")
    n = fit.count()
    cov, centre, rest = covariance(fit, n, size)
    variance, axes = np.linalg.eigh(cov)
    kept = [i for i in np.argsort(-variance)[:components] if variance[i] > LEAST_SHARE * np.trace(cov)]
    variance, axes, explained = variance[kept], axes[:, kept], variance[kept] / max(np.trace(cov), 1e-300)
    count = len(kept)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest / max(n, 1)) @ axes / np.sqrt(variance)

    def moments(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = np.array(totals(fit, count + count * count, moments, size, "double")) / max(n, 1)
    mean, products = sums[:count], sums[count:].reshape(count, count)
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            away = exact(exact(x - centre, n * n) * n - rest, size)
            deviation = pa.array(list(map(str, (away ** 2).sum(axis=1).tolist())), pa.string()).cast(pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(x)), count))
            each = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), each)),
                 pa.array(np.full(each * count, n)), deviation.take(row), pa.array(project(x).ravel()),
                 pa.array(np.tile(explained, each)), pa.array(np.full(each * count, error))],
                [c.split()[0] for c in WHITENED_TYPE.split(", ")])

    return rows.mapInArrow(apply, WHITENED_TYPE)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 16 strongest components; a deviation beyond a long is null."""
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
