"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import work_path

BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Store a table in the shared working folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(ids: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """Mark a table of ids for broadcasting if it has at most ``limit`` rows; a larger one is shuffled."""
    return F.broadcast(ids) if ids.count() <= limit else ids


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id, component_id.

    ``links`` has the columns a and b in any order; repeats, self-links and nulls do no harm. In every
    turn all ids move their links to the smallest id they know of, first over their larger neighbours and
    then over the smaller ones, until each id hangs directly on the smallest of its component. The number
    of turns grows with the logarithm of the longest path.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    known = stored(links.where("a <> b").select(a, b).distinct(), "links")
    state = None
    while True:
        both = known.unionAll(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        known = stored(small.select("link.*").where("a <> b").distinct(), "links")
        found = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return known.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
                known.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        state = found
