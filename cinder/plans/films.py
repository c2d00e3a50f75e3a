"""Film ratings: ingestion, popularity, per-film statistics and user histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.text import strip_non_ascii
from cinder.functions.time import utc_day
from cinder.operators.dimensions import (attach, clean_ratings, film_dimension, film_titles,
                                         quarantined_ratings)
from cinder.operators.merge import merge_batch, read_current
from cinder.operators.ranking import top_k
from cinder.operators.relational import approx_distinct_by_key, histogram
from cinder.operators.windows import record_before
from cinder.session import work_path
from cinder.sources.sinks import write_and_reload, write_table
from cinder.sources.tables import RATINGS, read_table
from cinder.streaming.core import merge_stream, table_stream

TOP_K = 10
HISTORY_USER = 1

# Shared SQL fragments: one title per film id, and the clean rating rows.
_TITLES = ("SELECT item_id, min(nullif(trim(title), '')) AS title FROM films GROUP BY item_id")
_CLEAN = ("SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings "
          "WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL "
          "AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)")


def _film_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def _most_rated(ratings: DataFrame, k: int) -> DataFrame:
    return top_k(_film_counts(ratings), [F.col("n_ratings").desc(), F.col("item_id").asc()],
                 k, rank="rank")


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per film (any rating, repeats included), least rated first, with title."""
    ratings = read_table(spark, data_dir, "ratings")
    films = read_table(spark, data_dir, "films")
    counts = attach(_film_counts(ratings), film_titles(films), "item_id")
    return counts.select("item_id", "n_ratings", "title").orderBy("n_ratings", "item_id")


FILM_POPULARITY_SQL = f"""
WITH t AS ({_TITLES})
SELECT r.item_id, count(*) AS n_ratings, any_value(t.title) AS title
FROM ratings r LEFT JOIN t USING (item_id)
GROUP BY r.item_id ORDER BY n_ratings, r.item_id
"""


def top_films_named(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most rated films (ties: smaller id first), ranked, with titles."""
    ratings = read_table(spark, data_dir, "ratings")
    films = read_table(spark, data_dir, "films")
    best = attach(_most_rated(ratings, k), film_titles(films), "item_id")
    return best.select("rank", "item_id", "n_ratings", "title").orderBy("rank")


TOP_FILMS_NAMED_SQL = f"""
WITH t AS ({_TITLES}),
c AS (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id),
b AS (SELECT * FROM c ORDER BY n_ratings DESC, item_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank,
       b.item_id, b.n_ratings, t.title
FROM b LEFT JOIN t USING (item_id) ORDER BY rank
"""


def top_films_then_named(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most rated films, then only those in the catalogue (none moves up)."""
    ratings = read_table(spark, data_dir, "ratings")
    films = read_table(spark, data_dir, "films")
    best = _most_rated(ratings, k).join(film_titles(films), "item_id", "inner")
    return best.select("item_id", "n_ratings", "title").orderBy(F.desc("n_ratings"), "item_id")


TOP_FILMS_THEN_NAMED_SQL = f"""
WITH t AS ({_TITLES}),
c AS (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id),
b AS (SELECT * FROM c ORDER BY n_ratings DESC, item_id LIMIT 10)
SELECT b.item_id, b.n_ratings, t.title FROM b JOIN t USING (item_id)
ORDER BY n_ratings DESC, item_id
"""


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = HISTORY_USER
                        ) -> DataFrame:
    """All rating rows of one user with film titles, by time then film."""
    ratings = read_table(spark, data_dir, "ratings")
    films = read_table(spark, data_dir, "films")
    mine = ratings.where(F.col("user_id") == user_id)
    return (attach(mine, film_titles(films), "item_id")
            .select("item_id", "rating", "rated_at", "title")
            .orderBy("rated_at", "item_id"))


USER_RATING_HISTORY_SQL = f"""
WITH t AS ({_TITLES})
SELECT r.item_id, r.rating, r.rated_at, t.title
FROM ratings r LEFT JOIN t USING (item_id) WHERE r.user_id = {HISTORY_USER}
ORDER BY r.rated_at, r.item_id
"""


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film with a clean rating: clean rows, distinct raters, mean rating, title."""
    ratings = read_table(spark, data_dir, "ratings")
    films = read_table(spark, data_dir, "films")
    stats = clean_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return (attach(stats, film_titles(films), "item_id")
            .select("item_id", "n_ratings", "n_users", "mean_rating", "title")
            .orderBy("item_id"))


FILM_RATING_STATS_SQL = f"""
WITH t AS ({_TITLES}), c AS ({_CLEAN})
SELECT c.item_id, count(*) AS n_ratings, count(DISTINCT c.user_id) AS n_users,
       avg(c.rating) AS mean_rating, any_value(t.title) AS title
FROM c LEFT JOIN t USING (item_id) GROUP BY c.item_id ORDER BY c.item_id
"""


def approx_distinct_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per film (all rows), estimated within a few percent."""
    ratings = read_table(spark, data_dir, "ratings").select("item_id", "user_id")
    return approx_distinct_by_key(ratings, "item_id", "user_id", "est_users")


def ascii_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with non-ASCII characters removed from its title."""
    films = read_table(spark, data_dir, "films")
    return films.select("item_id", strip_non_ascii(F.col("title")).alias("title"))


ASCII_TITLES_SQL = """
SELECT item_id, regexp_replace(title, '[^\\x00-\\x7F]', '', 'g') AS title FROM films
"""


def ingest_films(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the film dimension: one row per id, trimmed least title, genre list."""
    films = read_table(spark, data_dir, "films")
    path = out_dir or work_path(spark, "films_dim")
    return write_and_reload(film_dimension(films), path)


INGEST_FILMS_SQL = """
SELECT item_id, min(nullif(trim(title), '')) AS title,
       CASE WHEN min(genres) = '(no genres listed)' THEN CAST([] AS VARCHAR[])
            ELSE string_split(min(genres), '|') END AS genres
FROM films GROUP BY item_id
"""


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings: write the clean table (exact repeats collapsed) and a
    quarantine of invalid rows with a reason; return the clean table."""
    ratings = read_table(spark, data_dir, "ratings")
    base = out_dir or work_path(spark, "ratings_ingest")
    write_table(quarantined_ratings(ratings), f"{base}/quarantine")
    return write_and_reload(clean_ratings(ratings), f"{base}/clean")


INGEST_RATINGS_SQL = _CLEAN


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value as given (NULL is its own row), by value, NULL first."""
    ratings = read_table(spark, data_dir, "ratings")
    return histogram(ratings, "rating", "n")


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def current_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    glob: str | None = None, files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Merge the rating stream, batch by batch, into the current-ratings table.

    The stream's checkpoint records which files were merged, so a restart with the same
    ``out_dir`` resumes without losing or re-merging a batch; replays are harmless anyway.
    """
    base = out_dir or work_path(spark, "current_ratings")
    store = f"{base}/store"
    source = table_stream(spark, data_dir, "ratings", RATINGS, glob, files_per_trigger)
    merge_stream(source, lambda batch: merge_batch(batch, store), f"{base}/checkpoint")
    return read_current(spark, store)


CURRENT_RATINGS_SQL = f"""
WITH v AS ({_CLEAN})
SELECT user_id, item_id, rating, rated_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_versions FROM v)
WHERE rn = 1
"""


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated films, clean ratings and their mean, most rated genre first.

    A film counts once for each distinct genre in its catalogue genre list; films without
    a catalogue row or without genres count for none. Ratings are aggregated per film
    before the catalogue join, so the join and the genre explode work on one row per film.
    """
    per_film = clean_ratings(read_table(spark, data_dir, "ratings")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = film_dimension(read_table(spark, data_dir, "films")).select(
        "item_id", F.array_distinct("genres").alias("genres"))
    tagged = per_film.join(genres, "item_id").select(
        "item_id", "n", "s", F.explode("genres").alias("genre"))
    return (tagged.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_films"), F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating"))
            .orderBy(F.desc("n_ratings"), "genre"))


GENRE_POPULARITY_SQL = f"""
WITH c AS ({_CLEAN}),
p AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM c GROUP BY item_id),
f AS (SELECT item_id, CASE WHEN min(genres) = '(no genres listed)' THEN CAST([] AS VARCHAR[])
                           ELSE list_distinct(string_split(min(genres), '|')) END AS g
      FROM films GROUP BY item_id),
x AS (SELECT unnest(f.g) AS genre, p.n, p.s FROM p JOIN f USING (item_id))
SELECT genre, count(*) AS n_films, CAST(sum(n) AS BIGINT) AS n_ratings,
       sum(s) / sum(n) AS mean_rating
FROM x GROUP BY genre ORDER BY n_ratings DESC, genre
"""


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of an instant, whatever the session time zone."""
    return F.trunc(utc_day(ts), "month")


def monthly_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and UTC month of rating time: clean ratings and their mean, to follow how a
    film's reception moves over the years. Ordered by film, then month."""
    clean = clean_ratings(read_table(spark, data_dir, "ratings"))
    return (clean.groupBy("item_id", utc_month("rated_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
            .orderBy("item_id", "month"))


MONTHLY_FILM_RATINGS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT item_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM c GROUP BY 1, 2 ORDER BY item_id, month
"""


def rating_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with the film's and the user's number of ratings and mean just before it.

    Models can train on these columns without seeing the future: only ratings of an earlier instant count.
    """
    base = work_path(spark, "rating_context")
    rows = write_and_reload(clean_ratings(read_table(spark, data_dir, "ratings")), base)
    for key, name in (("item_id", "film"), ("user_id", "user")):
        before = record_before(rows.select(key, "rated_at", "rating"), key, "rated_at", "rating")
        mean = F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before"))
        rows = rows.join(before, [key, "rated_at"]).withColumns(
            {f"{name}_n_before": F.col("n_before"), f"{name}_mean_before": mean}).drop("n_before", "sum_before")
    return rows.select("user_id", "item_id", "rating", "rated_at", "film_n_before", "film_mean_before",
                       "user_n_before", "user_mean_before")


_EARLIER = "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

RATING_CONTEXT_SQL = f"""
SELECT user_id, item_id, rating, rated_at, count(*) OVER film AS film_n_before, avg(rating) OVER film AS film_mean_before,
       count(*) OVER person AS user_n_before, avg(rating) OVER person AS user_mean_before
FROM ({_CLEAN})
WINDOW film AS (PARTITION BY item_id {_EARLIER}), person AS (PARTITION BY user_id {_EARLIER})
"""
