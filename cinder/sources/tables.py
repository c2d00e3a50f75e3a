"""Declared schemas of the raw tables and a reader that applies them.

Every table is one Parquet file ``<name>.parquet`` under a data folder. Reading with a
declared schema avoids inference and fixes the column types jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])
FILMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])
READINGS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("qflag", T.StringType()),
])
PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])
BOOK_LINES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])
HEROES = T.StructType([
    T.StructField("hero_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
APPEARANCES = T.StructType([
    T.StructField("hero_id", T.LongType()),
    T.StructField("neighbors", T.ArrayType(T.LongType())),
])
ACCESS_LOG = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("server", T.StringType()),
    T.StructField("line", T.StringType()),
])
POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
])
READING_REPORTS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])
LOG_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("server", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "films": FILMS,
    "people": PEOPLE,
    "readings": READINGS,
    "purchases": PURCHASES,
    "book_lines": BOOK_LINES,
    "posts": POSTS,
    "heroes": HEROES,
    "appearances": APPEARANCES,
    "access_log": ACCESS_LOG,
    "points": POINTS,
    "reading_reports": READING_REPORTS,
    "log_deliveries": LOG_DELIVERIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
