"""Filtering URLs by rules and by a list, with a blocked Bloom filter before the exact lookup.

Rules name a host and the beginning of a path, and the longest fitting rule decides. URLs without a rule
are looked up in a list of canonical URLs. The list may be as large as the corpus, so its Bloom filter is
a table: each row is a block of 512 bits for the listed URLs whose hash falls there. A URL needs only its
own block, found by an equi-join; the few URLs whose bits are all set go on to an exact join with the
list, which removes the false positives.

A null URL, or one without ``://``, has an empty host and path, fits no rule, and is never listed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table

BITS_PER_URL = 12
WORDS = 8  # 64-bit words of a block; a URL sets one bit in each


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, tracking parameters or closing slash; null if not a URL."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)="))), "&")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", ""),
                    F.regexp_replace(url_path(url), r"(\.html|/)+$", ""))
    return F.when(url_host(url) != "", F.concat(page, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bit(url: Column, word: int) -> Column:
    """The URL's bit in one word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks: block, word_0 to word_7. ``listed`` has the column ``listed_url``."""
    url = F.col("listed_url")
    return listed.groupBy(_block(url, blocks).alias("block")).agg(
        *[F.bit_or(_bit(url, i)).alias(f"word_{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge each (page_id, url): host, path, rule, verdict, and whether the list names it.

    ``listed`` has a column ``listed_url`` of canonical URLs; nulls and repeats in it do no harm.
    """
    listed = listed.where(F.col("listed_url").isNotNull()).select("listed_url").distinct()
    blocks = max(1, -(-listed.count() * BITS_PER_URL // (64 * WORDS)))
    url = F.col("url")
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                         canonical_url(url).alias("canonical"))
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    asked = F.when(F.col("found").isNull(), F.col("canonical"))
    probes = ruled.withColumn("probe", F.coalesce(_block(asked, blocks), -1 - F.abs(F.hash("page_id")).cast("long")))
    possible = reduce(lambda a, b: a & b, [
        F.col(f"word_{i}").bitwiseAND(_bit(F.col("canonical"), i)) != 0 for i in range(WORDS)])
    probed = (probes.join(bloom_blocks(listed, blocks), F.col("probe") == F.col("block"), "left")
              .withColumn("possible", F.coalesce(possible, F.lit(False))))
    hits = (probed.where("possible")
            .join(listed.withColumn("is_listed", F.lit(True)), F.col("canonical") == F.col("listed_url"), "left"))
    rest = probed.where("not possible").withColumn("is_listed", F.lit(False))
    columns = ["page_id", "host", "path", F.col("found.rule").alias("rule"),
               F.coalesce("found.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"),
               F.coalesce("is_listed", F.lit(False)).alias("is_listed")]
    return hits.select(*columns).unionAll(rest.select(*columns))


def mirror_urls(pages: DataFrame) -> DataFrame:
    """Canonical URLs of pages that serve the same article as a page with a smaller id.

    A page without an ``<article>`` counts with its whole html. A URL that is also the canonical URL of an
    article's first page is left out, as blocking it would block the page that should stay.
    """
    html = F.coalesce("html", F.lit(""))
    article = F.regexp_extract(html, "(?s)<article>(.*)</article>", 1)
    keyed = pages.select("page_id", canonical_url(F.col("url")).alias("listed_url"),
                         F.sha1(F.when(article != "", article).otherwise(html).cast("binary")).alias("content"))
    first = keyed.groupBy("content").agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"),
                                         F.min_by("listed_url", "page_id").alias("first_url"))
    copies = keyed.join(first.where("pages > 1").drop("first_url"), "content").where("page_id > first_page")
    return (copies.select("listed_url").distinct()
            .join(first.select(F.col("first_url").alias("listed_url")).distinct(), "listed_url", "left_anti"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict: by rule, or else blocked when its URL is on the list of mirrors."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, mirror_urls(pages))
