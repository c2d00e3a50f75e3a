import datetime as dt

from cinder.operators.windows import record_before
from cinder.plans import films


def test_film_popularity(compare):
    got = compare(films.film_popularity, films.FILM_POPULARITY_SQL, ordered=True)
    assert len(got) > 0


def test_top_films(compare):
    assert len(compare(films.top_films_named, films.TOP_FILMS_NAMED_SQL, ordered=True)) == 10
    compare(films.top_films_then_named, films.TOP_FILMS_THEN_NAMED_SQL, ordered=True)


def test_user_history(compare):
    compare(films.user_rating_history, films.USER_RATING_HISTORY_SQL, ordered=True)


def test_film_rating_stats(compare):
    compare(films.film_rating_stats, films.FILM_RATING_STATS_SQL, ordered=True)


def test_rating_histogram(compare):
    compare(films.rating_histogram, films.RATING_HISTOGRAM_SQL, ordered=True)


def test_ascii_titles(compare):
    compare(films.ascii_titles, films.ASCII_TITLES_SQL)


def test_ingest(compare):
    compare(films.ingest_films, films.INGEST_FILMS_SQL)
    compare(films.ingest_ratings, films.INGEST_RATINGS_SQL)


def test_approx_raters_within_bound(spark, sf_small, duck):
    got = films.approx_distinct_raters_per_film(spark, sf_small).toPandas()
    exact = duck.execute(
        "SELECT item_id, count(DISTINCT user_id) AS n FROM ratings GROUP BY item_id").df()
    m = got.merge(exact, on="item_id", how="outer")
    assert len(m) == len(got) == len(exact)
    assert ((m.est_users - m.n).abs() <= 0.05 * m.n).all()


def test_approx_distinct_large_groups(spark):
    from cinder.operators.relational import approx_distinct_by_key
    from pyspark.sql import functions as F
    df = spark.range(0, 300000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    df = df.unionByName(spark.range(0, 5).select(F.lit(7).cast("long").alias("k"),
                                                 F.col("id").alias("v")))
    got = {r.k: r.est for r in approx_distinct_by_key(df, "k", "v", "est").collect()}
    assert got[7] == 5
    assert all(abs(got[k] - 100000) <= 5000 for k in (0, 1, 2))


def _small_ratings(spark):
    # made-up (user, item, rating) rows; user 4 rates only item 20
    rows = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 1.0), (2, 10, 3.0), (2, 20, 3.0),
            (3, 10, 4.0), (3, 30, 2.0), (4, 20, 5.0), (5, 40, 0.0), (5, 10, 2.0)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_genre_popularity(compare):
    got = compare(films.genre_popularity, films.GENRE_POPULARITY_SQL, ordered=True)
    assert len(got) > 0 and got["n_ratings"].is_monotonic_decreasing


def test_monthly_film_ratings(compare, spark):
    compare(films.monthly_film_ratings, films.MONTHLY_FILM_RATINGS_SQL, ordered=True)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        compare(films.monthly_film_ratings, films.MONTHLY_FILM_RATINGS_SQL, ordered=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rating_context(compare, compare_odd):
    for run in (compare, compare_odd):
        got = run(films.rating_context, films.RATING_CONTEXT_SQL)
        assert (got.film_n_before == 0).any() and (got.film_mean_before.isna() == (got.film_n_before == 0)).all()


def test_record_before_ignores_the_same_instant_and_crosses_buckets(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, day, 4.0), (1, day, 2.0), (1, day + dt.timedelta(seconds=1), 5.0), (1, day + dt.timedelta(days=40), 1.0),
            (2, day - dt.timedelta(days=1), 3.0)]
    table = spark.createDataFrame(rows, "k long, at timestamp, v double")
    found = {(r.k, r["at"]): (r.n_before, r.sum_before) for r in record_before(table, "k", "at", "v").collect()}
    assert found == {(1, rows[0][1]): (0, 0.0), (1, rows[2][1]): (2, 6.0), (1, rows[3][1]): (3, 11.0), (2, rows[4][1]): (0, 0.0)}
