"""Ordering, numbering and top-k.

Numbering rows in a total order is done without a single-partition window: the input is
range-partitioned and sorted by the full order (so even one hot value of the leading key is
spread over many partitions), checkpointed so partition contents are fixed, and every row's
number is its position within its partition plus the number of rows in earlier partitions.
The per-partition counts are one row per partition, a size known in advance, so that table
is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
              .drop("_mid"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_off"))
    # one row per partition of `ordered`: a size bounded by the partition count
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos") + 1)
            .drop("_off", "_pos"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (a total order over the given columns)."""
    return _numbered(df, order, name).drop("_pid")


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group following ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)`` but a group
    holding a large share of all rows is numbered across many tasks instead of one.
    """
    g = _numbered(df, [*[F.col(c) for c in group], *order], "_g")
    # first number of each group within each partition, then over all partitions
    per_part = g.groupBy("_pid", *group).agg(F.min("_g").alias("_first_p"))
    per_group = per_part.groupBy(*group).agg(F.min("_first_p").alias("_first"))
    starts = (per_part.alias("p")
              .join(per_group.alias("q"), [F.col(f"p.{c}").eqNullSafe(F.col(f"q.{c}"))
                                           for c in group])
              .select(F.col("p._pid").alias("_pid"), *[F.col(f"p.{c}").alias(c) for c in group],
                      F.col("q._first").alias("_first")))
    cond = [g["_pid"] == starts["_pid"]] + [g[c].eqNullSafe(starts[c]) for c in group]
    return (g.join(starts, cond)
            .select(*[g[c] for c in df.columns],
                    (g["_g"] - starts["_first"] + 1).alias(name)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first k rows in ``order``; optionally numbered 1..k in ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, never a full sort.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k.

    The ``row_number() <= k`` filter is planned with a group limit on both sides of the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
