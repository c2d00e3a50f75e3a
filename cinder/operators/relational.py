"""Keyed statistics: counts, means, sums, extremes and the arg-max."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_sql(spark, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def lookup(df: DataFrame, key: str, value: str, keys: DataFrame) -> DataFrame:
    """The least ``value`` of ``df`` for each row of ``keys`` (NULL when absent).

    Taking the least value keeps one row per key, so the lookup never multiplies rows.
    """
    one = df.groupBy(key).agg(F.min(value).alias(value))
    return keys.join(one, key, "left")


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` as a case-sensitive substring."""
    return df.where(F.col(col).contains(needle))


def histogram(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Rows per distinct value (NULL is a value of its own), ordered by value, NULL first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(col).asc_nulls_first()))


def mean_by_key(df: DataFrame, key: str, value: str, mean_name: str = "mean",
                count_name: str = "n") -> DataFrame:
    """Mean and count of ``value`` per ``key``, over rows where both are present."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.avg(F.col(value).cast("double")).alias(mean_name),
                 F.count(F.lit(1)).alias(count_name)))


def decimal_total_by_key(df: DataFrame, key: str, amount: str, total_name: str = "total",
                         precision: int = 18, scale: int = 2) -> DataFrame:
    """Exact decimal sum per key of a two-decimal amount; NULL amounts are ignored.

    Summing decimals makes the total independent of row order and partitioning.
    """
    dec = F.col(amount).cast(f"decimal({precision},{scale})")
    return (df.where(F.col(amount).isNotNull())
            .groupBy(key)
            .agg(F.sum(dec).cast(f"decimal({precision},{scale})").alias(total_name)))


def arg_max(df: DataFrame, value: str, key: str) -> DataFrame:
    """The single row with the largest ``value``; ties go to the largest ``key``.

    One aggregate of (value, key) structs: partial maxima per task, a single final row.
    """
    best = df.agg(F.max(F.struct(F.col(value), F.col(key))).alias("_best"))
    return best.select(F.col("_best")[key].alias(key), F.col("_best")[value].alias(value))


def approx_distinct_by_key(df: DataFrame, key: str, value: str, name: str,
                           precision: int = 14) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``key``; 0 for a key with only nulls.

    One HyperLogLog sketch per key, with 2**``precision`` registers (0.8 % standard error at 14). A
    sketch of few values keeps them in a short list and is exact, and sketches merge before the shuffle,
    so neither rare nor very frequent keys need a path of their own.
    """
    sketch = F.hll_sketch_agg(F.col(value), F.lit(precision))
    return df.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name))
