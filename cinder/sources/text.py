"""Readers for the text dialects the rating, catalogue, graph, people, weather and
regression jobs receive. Each returns typed columns; nothing is collected to the driver.

CSV-shaped inputs go through Spark's CSV source with a declared schema. Inputs whose
separators CSV cannot express (runs of blanks, a separator that also occurs inside the
last field) are read as lines and split with regular expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_DIALECTS = ("space", "tab", "colons", "comma")
CATALOG_DIALECTS = ("pipe", "colons", "comma")

# A null marker that never occurs in data, so empty CSV fields stay empty strings.
_NO_NULL_MARKER = "\u0000null\u0000"

_RAW_RATING = T.StructType([T.StructField(n, T.StringType()) for n in
                            ("user", "item", "rating", "epoch")])
_DIGITS = r"^[0-9]+$"


def drop_non_numeric(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is all digits (drops header and damaged lines)."""
    return df.where(F.col(col).rlike(_DIGITS))


def split_fields(lines: DataFrame, pattern: str, names: list[str], col: str = "value"
                 ) -> DataFrame:
    """Split a text column on ``pattern`` and name the leading fields (NULL if missing)."""
    parts = F.split(F.col(col), pattern)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _typed_ratings(raw: DataFrame) -> DataFrame:
    """Keep rows whose user field is all digits and cast the four fields."""
    kept = drop_non_numeric(raw, "user")
    return kept.select(
        F.col("user").cast("bigint").alias("user_id"),
        F.col("item").cast("bigint").alias("item_id"),
        F.when(F.length("rating") > 0, F.col("rating")).cast("double").alias("rating"),
        F.col("epoch").cast("bigint").alias("epoch_seconds"),
    )


def read_ratings(spark: SparkSession, path: str, dialect: str) -> DataFrame:
    """(user_id, item_id, rating, epoch_seconds) from rating text in one of four dialects:

    * ``space``  - fields separated by runs of spaces or tabs; a line with three fields has
      no rating;
    * ``tab``    - tab separated;
    * ``colons`` - separated by ``::``;
    * ``comma``  - comma separated with a header line.

    Header lines and lines whose user field is not all digits are dropped.
    """
    if dialect == "space":
        lines = spark.read.text(path).select(
            F.trim(F.col("value"), F.lit(" \t")).alias("value"))
        fields = split_fields(lines, r"[ \t]+", ["user", "item", "f3", "f4"])
        # three fields: the rating is the empty one
        raw = fields.select(
            "user", "item",
            F.when(F.col("f4").isNotNull(), F.col("f3")).alias("rating"),
            F.coalesce(F.col("f4"), F.col("f3")).alias("epoch"))
        return _typed_ratings(raw)
    sep = {"tab": "\t", "colons": "::", "comma": ","}[dialect]
    raw = spark.read.schema(_RAW_RATING).option("sep", sep).option("header", False).csv(path)
    return _typed_ratings(raw)


_CATALOG_COMMA = T.StructType([T.StructField(n, T.StringType()) for n in
                               ("movieId", "title", "genres")])


def read_catalog(spark: SparkSession, path: str, dialect: str,
                 encoding: str = "UTF-8") -> DataFrame:
    """(item_id, title) from catalogue text:

    * ``pipe``   - ``id|title|genres``, no quoting; genres may hold further ``|``;
    * ``colons`` - ``id::title::genres``, no quoting; the title runs to the last ``::``;
    * ``comma``  - header line, then standard CSV quoting (inner quotes doubled).

    Titles are returned exactly as written.
    """
    if dialect == "comma":
        df = (spark.read.schema(_CATALOG_COMMA).option("header", True).option("quote", '"')
              .option("escape", '"').option("encoding", encoding)
              .option("nullValue", _NO_NULL_MARKER).csv(path))
        return drop_non_numeric(df, "movieId").select(
            F.col("movieId").cast("bigint").alias("item_id"), "title")
    pattern = {"pipe": r"^([0-9]+)\|([^|]*)\|", "colons": r"(?s)^([0-9]+)::(.*)::"}[dialect]
    lines = spark.read.text(path)
    if encoding.upper() != "UTF-8":  # the text source keeps a line's bytes as they are
        lines = lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))
    kept = lines.where(F.col("value").rlike(pattern))
    return kept.select(F.regexp_extract("value", pattern, 1).cast("bigint").alias("item_id"),
                       F.regexp_extract("value", pattern, 2).alias("title"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """(hero_id, neighbors) from lines 'id n1 n2 ...' separated by one or more spaces.

    One row per line: lines of the same vertex are not merged, repeats are kept.
    """
    lines = spark.read.text(path)
    parts = F.split(F.trim(F.col("value")), " +")
    kept = lines.where(F.length(F.trim(F.col("value"))) > 0)
    return kept.select(
        F.get(parts, 0).cast("bigint").alias("hero_id"),
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                    lambda p: p.cast("bigint")).alias("neighbors"))


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """(hero_id, name) from lines 'id "name"': the name is the text between the first and
    the second double quote."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", r"^\s*([0-9]+)", 1).cast("bigint").alias("hero_id"),
        F.regexp_extract("value", r'^[^"]*"([^"]*)', 1).alias("name"))


_POINT = T.StructType([T.StructField("label", T.DoubleType()),
                       T.StructField("x", T.DoubleType())])


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """(label, x) from 'label,x' lines; an empty field is NULL."""
    return spark.read.schema(_POINT).option("header", False).csv(path)


def with_features(points: DataFrame, cols: tuple[str, ...] = ("x",)) -> DataFrame:
    """Adds the dense ``features`` vector MLlib estimators expect."""
    return VectorAssembler(inputCols=list(cols), outputCol="features",
                           handleInvalid="keep").transform(points)


PEOPLE_CSV = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   mode: str = "FAILFAST", header: bool = False) -> DataFrame:
    """Delimited text with a declared schema (no inference).

    ``FAILFAST`` makes a malformed value fail the read with an error naming the file, also
    when its column is not selected; ``PERMISSIVE`` turns it into NULLs. Quotes are doubled
    inside quoted fields; spaces around values are kept.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    reader = (spark.read.option("sep", sep).option("header", header).option("mode", mode)
              .option("quote", '"').option("escape", '"'))
    if mode != "FAILFAST":
        return reader.schema(schema).csv(path)
    # Spark parses only selected columns, so the check is a filter over all typed ones
    typed = [f for f in schema if not isinstance(f.dataType, T.StringType)]
    bad = F.lit(False)
    for field in typed:
        value = F.col(field.name)
        bad = bad | (value.isNotNull() & (value.try_cast(field.dataType).isNull()
                                          | (value != F.trim(value))))
    message = F.concat(F.lit("malformed value in "), F.col("_metadata.file_path"))
    return (reader.schema(text).csv(path)
            .where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
            .select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 'id,name,age,num_friends' files with a declared schema.

    The read fails (naming the file) on a present but malformed number instead of
    returning a row; empty fields are NULL and spaces around names are kept.
    """
    return read_delimited(spark, path, PEOPLE_CSV)


_RAW_WEATHER = T.StructType([T.StructField(n, T.StringType()) for n in
                             ("station", "day", "element", "value", "qflag")])


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """(station, observed_on, element, value, qflag) from 'station,yyyymmdd,element,value,
    qflag' lines; the element is kept exactly as written."""
    raw = spark.read.schema(_RAW_WEATHER).option("header", False).csv(path)
    return raw.select("station", F.to_date("day", "yyyyMMdd").alias("observed_on"), "element",
                      F.col("value").cast("double").alias("value"), "qflag")
