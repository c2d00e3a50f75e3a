"""String expressions for words, hashtags, topics and non-ASCII text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits or underscore; everything else separates.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"
# A hashtag is '#' immediately followed by one or more word characters.
HASHTAG = r"#[\p{L}\p{N}_]+"
NON_ASCII = r"[^\x00-\x7F]"
# Runs of ASCII characters, or one non-ASCII code point at a time.
ASCII_RUN_OR_CODE_POINT = r"(?s)[\x00-\x7F]+|."

# Topic words searched for in posts.
DEFAULT_TOPICS = ("tea", "coffee", "rain", "jazz", "chess", "bikes", "pasta", "stars")

WHITESPACE = " \t\n\r\u000b\u000c"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(c, F.lit(WHITESPACE))


def non_empty_trimmed(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = trim_space(c)
    return F.when(F.length(t) > 0, t)


def words(c: Column) -> Column:
    """Array of lower-cased word tokens of a text column, empty tokens removed."""
    parts = F.split(F.lower(c), WORD_SEPARATOR)
    return F.filter(parts, lambda w: F.length(w) > 0)


def strip_non_ascii(c: Column) -> Column:
    """Delete every character above U+007F."""
    return F.regexp_replace(c, NON_ASCII, "")


def escape_non_ascii(c: Column) -> Column:
    """Replace each non-ASCII code point by its decimal reference, e.g. 'é' -> '&#233;'."""
    pieces = F.regexp_extract_all(c, F.lit(ASCII_RUN_OR_CODE_POINT), 0)
    escaped = F.transform(
        pieces,
        lambda p: F.when(F.ascii(p) < 128, p).otherwise(
            F.concat(F.lit("&#"), F.ascii(p).cast("string"), F.lit(";"))),
    )
    return F.when(c.rlike(NON_ASCII), F.array_join(escaped, "")).otherwise(c)


def first_hashtag(c: Column) -> Column:
    """The first hashtag of a text with its '#', case kept; NULL when there is none."""
    tag = F.regexp_extract(c, HASHTAG, 0)
    return F.when(F.length(tag) > 0, tag)


def hashtags(c: Column) -> Column:
    """Array of a text's distinct hashtags, lower-cased after they are found: a small letter can take up several
    characters, some of which would end the hashtag."""
    return F.array_distinct(F.transform(F.regexp_extract_all(c, F.lit(HASHTAG), 0), F.lower))


def mentioned_topics(c: Column, topics: Sequence[str] = DEFAULT_TOPICS) -> Column:
    """Array of the topics whose word occurs as a substring of the lower-cased text."""
    lowered = F.lower(c)
    return F.filter(F.array(*[F.lit(t) for t in topics]), lambda t: F.contains(lowered, t))
