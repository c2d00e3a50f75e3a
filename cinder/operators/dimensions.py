"""Dimension tables (one row per id) and rating validation.

Raw catalogue and name tables repeat ids, pad names with spaces and hold empty or null
names. Every lookup goes through a dimension with exactly one row per id, so a join can
never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.functions.text import non_empty_trimmed

# Ratings are whole or half stars from 0.5 to 5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def least_trimmed(name_col: str) -> Column:
    """Aggregate: the least (by code point) non-empty trimmed value of a text column."""
    return F.min(non_empty_trimmed(F.col(name_col)))


def film_titles(films: DataFrame) -> DataFrame:
    """(item_id, title): one display title per film id."""
    return films.groupBy("item_id").agg(least_trimmed("title").alias("title"))


def film_dimension(films: DataFrame) -> DataFrame:
    """(item_id, title, genres): one row per film id with its genre list.

    genres comes from the id's least non-null genre string, split on '|';
    '(no genres listed)' gives an empty list.
    """
    agg = films.groupBy("item_id").agg(
        least_trimmed("title").alias("title"),
        F.min("genres").alias("_genres"),
    )
    genres = (F.when(F.col("_genres") == "(no genres listed)", F.array().cast("array<string>"))
              .otherwise(F.split(F.col("_genres"), r"\|")))
    return agg.select("item_id", "title", genres.alias("genres"))


def hero_names(heroes: DataFrame) -> DataFrame:
    """(hero_id, name): one display name per hero id."""
    return heroes.groupBy("hero_id").agg(least_trimmed("name").alias("name"))


def attach(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join a one-row-per-key dimension. Adaptive execution broadcasts it when the
    measured size of the dimension side is below the broadcast threshold."""
    return df.join(dim, key, "left")


def rating_is_null(c_user="user_id", c_item="item_id", c_rating="rating",
                   c_time="rated_at") -> Column:
    return (F.col(c_user).isNull() | F.col(c_item).isNull() | F.col(c_rating).isNull()
            | F.col(c_time).isNull())


def rating_in_scale(c_rating: str = "rating") -> Column:
    return F.col(c_rating).isin(*RATING_SCALE)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with every field present and a rating on the half-star scale."""
    return ratings.where(~rating_is_null() & rating_in_scale())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with exact repeats collapsed; re-ratings stay separate rows."""
    return valid_ratings(ratings.select(*RATING_COLUMNS)).distinct()


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with reason 'null' (any null field) or 'range'."""
    reason = F.when(rating_is_null(), F.lit("null")).otherwise(F.lit("range"))
    return (ratings.select(*RATING_COLUMNS)
            .where(rating_is_null() | ~rating_in_scale())
            .withColumn("reason", reason))
