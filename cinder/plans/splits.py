"""Rating splits for evaluation: per-user holdout and time-ordered k-fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import splits
from cinder.session import work_path
from cinder.sources.sinks import write_and_reload, write_table
from cinder.sources.tables import read_table

HOLDOUT_START = 1
HOLDOUT_STOP = 10
FOLDS = 5


def holdout_per_user(spark: SparkSession, data_dir: str, start: int = HOLDOUT_START,
                     stop: int = HOLDOUT_STOP, max_test: int = 0,
                     out_dir: str | None = None) -> DataFrame:
    """Every rating with its per-user number and split; written as the tables ``train`` and ``test``."""
    ratings = read_table(spark, data_dir, "ratings")
    base = out_dir or work_path(spark, "holdout")
    split = splits.holdout_per_user(ratings, start, stop, max_test).checkpoint(eager=True)
    train, test = (write_and_reload(split.where(F.col("split") == part), f"{base}/{part}") for part in ("train", "test"))
    return train.unionByName(test)


HOLDOUT_PER_USER_SQL = f"""
SELECT user_id, seq, item_id, rating, rated_at,
       CASE WHEN seq BETWEEN {HOLDOUT_START} AND {HOLDOUT_STOP} THEN 'test' ELSE 'train' END
         AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY rated_at, item_id, rating NULLS FIRST) AS seq FROM ratings)
"""


def kfold_splits(spark: SparkSession, data_dir: str, k: int = FOLDS,
                 out_dir: str | None = None) -> DataFrame:
    """Every rating with its time-order number and fold.

    The table ``test`` holds each fold's test set in its partition ``fold=i``, the table ``train`` its training set:
    a copy of all rows of the other folds.
    """
    ratings = read_table(spark, data_dir, "ratings")
    base = out_dir or work_path(spark, "kfold")
    folds = write_and_reload(splits.kfold(ratings, k), f"{base}/test", ["fold"])
    others = F.explode(F.array_remove(F.sequence(F.lit(1), F.lit(k)), F.col("fold")))
    write_table(folds.withColumn("fold", others), f"{base}/train", ["fold"])
    return folds.select("seq", "user_id", "item_id", "rating", "rated_at", F.col("fold").cast("int"))


KFOLD_SPLITS_SQL = f"""
WITH s AS (SELECT row_number() OVER (ORDER BY rated_at, user_id, item_id, rating NULLS FIRST)
                    AS seq, user_id, item_id, rating, rated_at FROM ratings),
n AS (SELECT count(*) AS n, count(*) // {FOLDS} AS q, count(*) % {FOLDS} AS r FROM ratings)
SELECT seq, user_id, item_id, rating, rated_at,
       CAST(CASE WHEN seq <= r * (q + 1) THEN (seq - 1) // (q + 1) + 1
                 ELSE r + (seq - r * (q + 1) - 1) // q + 1 END AS INTEGER) AS fold
FROM s, n
"""


def fold_sets(spark: SparkSession, folds_path: str, i: int) -> tuple[DataFrame, DataFrame]:
    """(training set, test set) of fold ``i`` as :func:`kfold_splits` wrote them; each reads one partition."""
    train, test = (spark.read.parquet(f"{folds_path}/{part}").where(F.col("fold") == i) for part in ("train", "test"))
    return train, test
