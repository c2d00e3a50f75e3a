"""Word, topic and hashtag aggregates over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.text import DEFAULT_TOPICS, first_hashtag, mentioned_topics, words


def word_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """(word, n): occurrences of each lower-cased word."""
    tokens = lines.select(F.explode(words(F.col(text_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def post_topics(posts: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """(post_id, topic, text): one row per post and topic it mentions."""
    return posts.select("post_id", "text",
                        F.explode(mentioned_topics(F.col("text"), topics)).alias("topic"))


def hashtag_counts(posts: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """(topic, hashtag, n): posts per topic counted by their first hashtag.

    The hashtag is extracted once per post, and posts without one are dropped, before the
    post is repeated for each topic it mentions.
    """
    tagged = (posts.select(first_hashtag(F.col("text")).alias("hashtag"), "text")
              .where(F.col("hashtag").isNotNull()))
    per_topic = tagged.select(
        "hashtag", F.explode(mentioned_topics(F.col("text"), topics)).alias("topic"))
    return per_topic.groupBy("topic", "hashtag").agg(F.count(F.lit(1)).alias("n"))
