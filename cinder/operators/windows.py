"""Counts in sliding time windows, gap-based sessions and records so far, batch or streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators.ranking import top_k_per_group
from cinder.session import checkpoint_root

WINDOW = "30 seconds"
SLIDE = "10 seconds"


def sliding_counts(df: DataFrame, time_col: str, key: str, size: str = WINDOW,
                   slide: str = SLIDE, watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, key, n) over half-open windows aligned to the epoch.

    Rows without a time fall in no window. Works on streaming input as well. With a
    ``watermark`` (a delay such as "10 minutes") a stream keeps state only for windows
    that can still change and can emit each window once, in append mode, when it closes;
    rows arriving later than the watermark are then left out.
    """
    timed = df.where(F.col(time_col).isNotNull())
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    counts = timed.groupBy(F.window(time_col, size, slide).alias("w"), key).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), key, "n")


def top_per_window(counts: DataFrame, key: str, k: int = 3) -> DataFrame:
    """(window_start, rank, key, n): the k largest counts per window, ties by key."""
    best = top_k_per_group(counts, ["window_start"], [F.col("n").desc(), F.col(key).asc()], k)
    return best.select("window_start", F.col("rank").cast("int").alias("rank"), key, "n")


def sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int = 1800,
             bucket_seconds: int = 3600, materialize: bool = True) -> DataFrame:
    """Adds ``session`` (1, 2, ... per key in time order) to rows with a key and a time.

    A key's first row starts a session, and so does any row more than ``gap_seconds``
    after the key's previous row. Rows at the same instant share a session.

    Sessions are numbered over the distinct times of a key and then joined to its rows, so a key
    with a large share of the rows weighs no more than its seconds do. No window runs over a whole
    key either: times are windowed per (key, time bucket of ``bucket_seconds``), and what crosses
    bucket boundaries - the key's last time before the bucket and the number of sessions started in
    earlier buckets - comes from windows over the small per-(key, bucket) tables. With
    ``materialize`` the timed rows are checkpointed first, so an expensive input feeds those
    branches without being recomputed.
    """
    us = F.unix_micros(F.col(time_col))
    rows = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .withColumn("_us", us)
            .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000))))
    if materialize:
        checkpoint_root(df.sparkSession)
        rows = rows.checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    times = rows.select(key, "_us", "_b").distinct()
    carry = (times.groupBy(key, "_b").agg(F.max("_us").alias("_last"))
             .withColumn("_prev_last", F.max("_last").over(earlier))
             .select(key, "_b", "_prev_last"))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_us")
    prev = F.coalesce(F.lag("_us").over(in_bucket), F.col("_prev_last"))
    gap = F.lit(gap_seconds * 1_000_000)
    flagged = (times.join(carry, [key, "_b"])
               .withColumn("_start", F.when(prev.isNull() | (F.col("_us") - prev > gap), 1)
                           .otherwise(0))
               .withColumn("_within", F.sum("_start").over(
                   in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    offsets = (flagged.groupBy(key, "_b").agg(F.sum("_start").alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select(key, "_b", "_off"))
    numbered = flagged.join(offsets, [key, "_b"]).select(
        key, "_us", (F.col("_off") + F.col("_within")).cast("int").alias("session"))
    return rows.join(numbered, [key, "_us"]).drop("_us", "_b")


def record_before(df: DataFrame, key: str, time_col: str, value: str, bucket_seconds: int = 86_400) -> DataFrame:
    """(key, time, n_before, sum_before): what a key's rows with a strictly smaller time amount to.

    One row per key and distinct time, so rows of the same instant do not see each other. As in :func:`sessions`, no
    window runs over a whole key: times are added up within a bucket, and earlier buckets come from a window
    over one row per key and bucket. A key that holds a large share of all rows is thus the work of many tasks.
    """
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
    times = (df.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
             .withColumn("_b", bucket))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (times.groupBy(key, "_b").agg(F.sum("_n").alias("_bn"), F.sum("_s").alias("_bs"))
               .select(key, "_b", F.sum("_bn").over(earlier).alias("_cn"), F.sum("_bs").over(earlier).alias("_cs")))
    in_bucket = Window.partitionBy(key, "_b").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)

    def total(part: str, carry: str) -> Column:
        return F.coalesce(F.sum(part).over(in_bucket), F.lit(0)) + F.coalesce(carry, F.lit(0))

    return times.join(carried, [key, "_b"]).select(
        key, time_col, total("_n", "_cn").alias("n_before"), total("_s", "_cs").alias("sum_before"))
