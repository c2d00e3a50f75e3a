import datetime as dt

from pyspark.sql import functions as F
from cinder.plans import splits as split_jobs

# (seq, user, item, rating) rows of the small ratings case, timed in seq order
SMALL = [(1, 1, 10, 5.0), (2, 1, 20, 4.0), (3, 1, 30, 1.0), (4, 2, 10, 3.0), (5, 2, 20, 3.0),
         (6, 3, 10, 4.0), (7, 3, 30, 2.0), (8, 4, 20, 5.0), (9, 5, 40, 0.0), (10, 5, 10, 2.0)]


def _small(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [(u, i, r, base + dt.timedelta(seconds=s)) for s, u, i, r in SMALL]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")


def _test_secs(df):
    return sorted(r.rated_at.second for r in df.where(F.col("split") == "test").collect())


def test_skewed_user_numbering(spark):
    # one user holds most rows: numbering must still be 1..n per user
    from cinder.operators.ranking import row_number_within
    df = spark.range(0, 20000).select((F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 7))
                                       .alias("g"), F.col("id").alias("v")).repartition(8)
    got = row_number_within(df, ["g"], [F.col("v").desc()], "rn")
    check = got.groupBy("g").agg(F.count("*").alias("n"), F.min("rn").alias("lo"),
                                 F.max("rn").alias("hi"), F.countDistinct("rn").alias("d"))
    for r in check.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    top = got.where("g = 0 AND rn = 1").first()
    assert top.v == 19999


def test_split_jobs_match_sql(compare):
    compare(split_jobs.holdout_per_user, split_jobs.HOLDOUT_PER_USER_SQL)
    compare(split_jobs.kfold_splits, split_jobs.KFOLD_SPLITS_SQL)


def test_written_folds(spark, sf_small, tmp_path):
    folds = split_jobs.kfold_splits(spark, sf_small, out_dir=str(tmp_path)).toPandas()
    assert len(folds) == spark.read.parquet(f"{sf_small}/ratings.parquet").count()
    for i in range(1, 6):
        train, test = (sorted(r.seq for r in part.collect()) for part in split_jobs.fold_sets(spark, str(tmp_path), i))
        plan = split_jobs.fold_sets(spark, str(tmp_path), i)[1]._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(fold" in plan
        assert test == sorted(folds.seq[folds.fold == i]) and train == sorted(folds.seq[folds.fold != i])


def test_written_holdout(spark, sf_small, tmp_path):
    rows = split_jobs.holdout_per_user(spark, sf_small, out_dir=str(tmp_path)).toPandas()
    for part in ("train", "test"):
        written = spark.read.parquet(f"{tmp_path}/{part}").toPandas()
        assert set(written.split) == {part}
        assert set(zip(written.user_id, written.seq)) == set(map(tuple, rows[rows.split == part][["user_id", "seq"]].values))
