"""Running counts and rankings over streams of log lines, ratings and posts.

Each builder takes a streaming DataFrame (or a batch one - the transforms are the same)
and returns the aggregate to publish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.logs import PARSED_COLUMNS, parse_access_log
from cinder.functions.text import DEFAULT_TOPICS
from cinder.operators.ranking import top_k
from cinder.operators.text import hashtag_counts
from cinder.operators.windows import sliding_counts


def status_counts(log_lines: DataFrame) -> DataFrame:
    """(status, n): requests per HTTP status; unparsed lines form the NULL group."""
    parsed = parse_access_log(log_lines)
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def stamp_arrival(df: DataFrame, name: str = "arrived_at") -> DataFrame:
    """Adds the processing time of the micro-batch (one value per trigger)."""
    return df.withColumn(name, F.current_timestamp())


def arrival_window_counts(log_lines: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Requests per endpoint in 30 s windows sliding by 10 s over arrival time, ranked
    across all windows. ``time_col`` is the collector's arrival stamp by default; pass the
    column added by :func:`stamp_arrival` to window on processing time instead."""
    parsed = parse_access_log(log_lines)
    counts = sliding_counts(parsed, time_col, "endpoint")
    return counts.orderBy(F.desc("n"), "window_start", "endpoint")


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    return parse_access_log(log_lines).select(*PARSED_COLUMNS)


def film_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_films_then_named(counts: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """Top k films by count (ties: smaller id), then only those in the catalogue."""
    best = top_k(counts, [F.col("n_ratings").desc(), F.col("item_id").asc()], k, rank=None)
    return (best.join(titles, "item_id", "inner")
            .select("item_id", "n_ratings", "title")
            .orderBy(F.desc("n_ratings"), "item_id"))


def topic_hashtag_counts(posts: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """(topic, hashtag, n): posts per topic counted by their first hashtag."""
    return hashtag_counts(posts, topics)
