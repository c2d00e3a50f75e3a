"""Word frequencies over book lines, and topic / hashtag analysis of posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.text import (DEFAULT_TOPICS, escape_non_ascii, first_hashtag, hashtags,
                                   strip_non_ascii, words)
from cinder.functions.time import utc_day
from cinder.operators.ranking import top_k_per_group
from cinder.operators.text import hashtag_counts, post_topics, word_counts
from cinder.sources.tables import read_table

KEY_TERMS = 10
TRENDS = 10


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all book lines, least frequent first, then by word."""
    return word_counts(read_table(spark, data_dir, "book_lines")).orderBy("n", "word")


_WORDS = ("SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(lower(line), "
          "'[^\\p{L}\\p{N}_]+')) AS w FROM book_lines) WHERE w <> ''")

WORD_FREQUENCIES_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word ORDER BY n, word"


def word_frequencies_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with non-ASCII removed after counting; emptied words dropped, rows not
    merged."""
    counts = word_counts(read_table(spark, data_dir, "book_lines"))
    stripped = counts.select(strip_non_ascii(F.col("word")).alias("word"), "n")
    return stripped.where(F.length("word") > 0).orderBy("n", "word")


WORD_FREQUENCIES_ASCII_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word),
s AS (SELECT regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS word, n FROM c)
SELECT word, n FROM s WHERE word <> '' ORDER BY n, word
"""


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    lines = read_table(spark, data_dir, "book_lines")
    return lines.select("book_id", "line_no", F.posexplode(words(F.col("line")))).select(
        "book_id", "line_no", (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("col").alias("word"))


BOOK_TOKENS_SQL = """
SELECT book_id, line_no, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT book_id, line_no, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word
  FROM (SELECT book_id, line_no,
               list_filter(regexp_split_to_array(lower(line), '[^\\p{L}\\p{N}_]+'),
                           lambda x: x <> '')
                 AS ws FROM book_lines))
"""


def post_topic_matches(spark: SparkSession, data_dir: str,
                       topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return post_topics(posts, topics).select("post_id", "topic")


_TOPICS_SQL = ", ".join(f"('{t}')" for t in DEFAULT_TOPICS)

POST_TOPIC_MATCHES_SQL = f"""
SELECT p.post_id, t.topic FROM posts p JOIN (VALUES {_TOPICS_SQL}) AS t(topic)
  ON contains(lower(p.text), t.topic)
"""


def hashtag_counts_by_topic(spark: SparkSession, data_dir: str,
                            topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Per topic, first-hashtag counts, most frequent first."""
    counts = hashtag_counts(read_table(spark, data_dir, "posts"), topics)
    return counts.orderBy("topic", F.desc("n"), "hashtag")


HASHTAG_COUNTS_BY_TOPIC_SQL = f"""
SELECT t.topic, regexp_extract(p.text, '#[\\p{{L}}\\p{{N}}_]+', 0) AS hashtag, count(*) AS n
FROM posts p JOIN (VALUES {_TOPICS_SQL}) AS t(topic) ON contains(lower(p.text), t.topic)
WHERE regexp_extract(p.text, '#[\\p{{L}}\\p{{N}}_]+', 0) <> ''
GROUP BY 1, 2 ORDER BY topic, n DESC, hashtag
"""


def first_hashtag_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    tagged = posts.select("post_id", first_hashtag(F.col("text")).alias("hashtag"))
    return tagged.where(F.col("hashtag").isNotNull())


FIRST_HASHTAG_PER_POST_SQL = """
SELECT post_id, regexp_extract(text, '#[\\p{L}\\p{N}_]+', 0) AS hashtag FROM posts
WHERE regexp_extract(text, '#[\\p{L}\\p{N}_]+', 0) <> ''
"""


def escape_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return (posts.where(F.col("text").isNotNull())
            .select("post_id", escape_non_ascii(F.col("text")).alias("escaped")))


ESCAPE_POST_TEXT_SQL = """
SELECT post_id,
       array_to_string(list_transform(string_split(text, ''),
         lambda c: CASE WHEN unicode(c) < 128 THEN c ELSE '&#' || unicode(c) || ';' END), '')
         AS escaped
FROM posts WHERE text IS NOT NULL
"""


def book_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the ten words that set it apart: frequent in the book, found in few other books."""
    lines = read_table(spark, data_dir, "book_lines")
    books = lines.select(F.count_distinct("book_id")).scalar()
    counts = (lines.select("book_id", F.explode(words(F.col("line"))).alias("word"))
              .groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    weight = F.round(F.col("n") * F.log((books + 1) / F.col("n_books")), 6)
    return top_k_per_group(counts.join(spread, "word").withColumn("weight", weight), ["book_id"],
                           [F.col("weight").desc(), F.col("word").asc()], KEY_TERMS).select(
        "book_id", "rank", "word", "n", "n_books", "weight")


BOOK_KEY_TERMS_SQL = f"""
WITH t AS (SELECT book_id, unnest(regexp_split_to_array(lower(line), '[^\\p{{L}}\\p{{N}}_]+')) AS word FROM book_lines),
c AS (SELECT book_id, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL),
b AS (SELECT word, count(*) AS n_books FROM c GROUP BY word),
w AS (SELECT *, round(n * ln(((SELECT count(DISTINCT book_id) FROM book_lines) + 1) / n_books), 6) AS weight
      FROM c JOIN b USING (word))
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY weight DESC, word) AS INTEGER) AS rank,
       word, n, n_books, weight
FROM w QUALIFY rank <= {KEY_TERMS}
"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the ten hashtags whose number of posts rose most against the day before."""
    posts = read_table(spark, data_dir, "posts")
    first_day = posts.select(F.min(utc_day("created_at"))).scalar()
    counts = (posts.select("post_id", utc_day("created_at").alias("day"),
                           F.explode(hashtags(F.col("text"))).alias("hashtag"))
              .distinct().groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    before = counts.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("n").alias("n_before"))
    rises = (counts.join(before, ["day", "hashtag"], "left").fillna(0, ["n_before"])
             .withColumn("rise", F.col("n") - F.col("n_before"))
             .where((F.col("rise") > 0) & (F.col("day") > first_day)))
    order = [F.col("rise").desc(), F.col("n").desc(), F.col("hashtag").asc()]
    return top_k_per_group(rises, ["day"], order, TRENDS).select("day", "rank", "hashtag", "n", "n_before", "rise")


TRENDING_HASHTAGS_SQL = f"""
WITH p AS (SELECT post_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, text FROM posts),
t AS (SELECT DISTINCT post_id, day, lower(unnest(regexp_extract_all(text, '#[\\p{{L}}\\p{{N}}_]+'))) AS hashtag FROM p),
c AS (SELECT day, hashtag, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT c.day, c.hashtag, c.n, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS rise
      FROM c LEFT JOIN c b ON b.hashtag = c.hashtag AND b.day + 1 = c.day)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, n DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n, n_before, rise
FROM r WHERE rise > 0 AND day > (SELECT min(day) FROM p) QUALIFY rank <= {TRENDS}
"""
