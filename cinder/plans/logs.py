"""Web access logs: parsing, quarantine, windowed endpoint counts and distinct hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.logs import PARSED_COLUMNS, parse_access_log as parse_lines
from cinder.operators.deliveries import delivery_store, hourly_totals, merge_deliveries
from cinder.operators.merge import MergeStore
from cinder.operators.relational import approx_distinct_by_key
from cinder.operators.windows import sessions, sliding_counts, top_per_window
from cinder.session import work_path
from cinder.sources.sinks import write_and_reload, write_table
from cinder.sources.tables import LOG_DELIVERIES, read_table
from cinder.streaming.core import merge_stream, table_stream

TOP_K = 3


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "access_log")).select(*PARSED_COLUMNS)


def unparsed(parsed: DataFrame) -> DataFrame:
    """Rows whose status or time could not be read."""
    return parsed.where(F.col("status").isNull() | F.col("ts").isNull())


def parse_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Write every line as a typed request row and the unreadable ones to a quarantine."""
    base = out_dir or work_path(spark, "access_log_parsed")
    table = write_and_reload(parsed_requests(spark, data_dir), f"{base}/requests")
    write_table(unparsed(table), f"{base}/quarantine")
    return table


# SQL statement of the parse: each field from its own pattern, NULL when absent.
PARSED_REQUESTS_SQL = """
SELECT received_at, server,
  nullif(regexp_extract(line, '^([^ ]+) ', 1), '') AS host,
  try_strptime(nullif(regexp_extract(line,
    '\\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\]', 1), ''),
    '%d/%b/%Y:%H:%M:%S %z') AS ts,
  CASE WHEN regexp_matches(line, '^[^"]*"([^"]*)"')
       THEN string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[1] END AS method,
  CASE WHEN regexp_matches(line, '^[^"]*"([^"]*)"')
       THEN string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2] END AS endpoint,
  CASE WHEN regexp_matches(line, '^[^"]*"([^"]*)"')
       THEN string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[3] END AS protocol,
  TRY_CAST(nullif(regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})(?:[^0-9]|$)', 1), '') AS INTEGER)
    AS status,
  TRY_CAST(nullif(regexp_extract(line, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)', 1), '') AS BIGINT)
    AS content_size
FROM access_log
"""

PARSE_ACCESS_LOG_SQL = PARSED_REQUESTS_SQL


def endpoint_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per endpoint in 30 s windows sliding by 10 s, on the log's own time."""
    return sliding_counts(parsed_requests(spark, data_dir), "ts", "endpoint")


_WINDOWED = f"""
w AS (SELECT endpoint,
             to_timestamp(CAST(floor(epoch(ts) / 10) * 10 - 10 * k AS BIGINT)) AS window_start
      FROM ({PARSED_REQUESTS_SQL}) CROSS JOIN (VALUES (0), (1), (2)) AS o(k) WHERE ts IS NOT NULL),
c AS (SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint,
             count(*) AS n FROM w GROUP BY window_start, endpoint)
"""

ENDPOINT_SLIDING_COUNTS_SQL = f"WITH {_WINDOWED} SELECT * FROM c"


def top_urls_per_window(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k busiest endpoints of every sliding window (ties by endpoint)."""
    counts = endpoint_sliding_counts(spark, data_dir).where(F.col("endpoint").isNotNull())
    return top_per_window(counts, "endpoint", k)


TOP_URLS_PER_WINDOW_SQL = f"""
WITH {_WINDOWED},
r AS (SELECT window_start,
             CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, endpoint)
                  AS INTEGER) AS rank, endpoint, n
      FROM c WHERE endpoint IS NOT NULL)
SELECT * FROM r WHERE rank <= {TOP_K}
"""


def approx_distinct_hosts_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client hosts per endpoint, estimated within a few percent."""
    parsed = parsed_requests(spark, data_dir).where(F.col("endpoint").isNotNull())
    return approx_distinct_by_key(parsed.select("endpoint", "host"), "endpoint", "host", "est_hosts")


SESSION_GAP_SECONDS = 1800


def request_sessions(spark: SparkSession, data_dir: str,
                     gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client host, visits split at gaps of more than 30 minutes of log time: start,
    end, requests and distinct endpoints of each session."""
    parsed = parsed_requests(spark, data_dir).select("host", "ts", "endpoint")
    tagged = sessions(parsed, "host", "ts", gap_seconds)
    return tagged.groupBy("host", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("endpoint").alias("n_endpoints"))


REQUEST_SESSIONS_SQL = f"""
WITH t AS (SELECT host, ts, endpoint FROM ({PARSED_REQUESTS_SQL})
           WHERE host IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host ORDER BY ts))
                          > {SESSION_GAP_SECONDS} * 1000000
                     THEN 1 ELSE 0 END AS s FROM t),
g AS (SELECT *, sum(s) OVER (PARTITION BY host ORDER BY ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT host, CAST(session AS INTEGER) AS session, min(ts) AS session_start,
       max(ts) AS session_end, count(*) AS n_requests, count(DISTINCT endpoint) AS n_endpoints
FROM g GROUP BY host, session
"""


def merged_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None, glob: str | None = None,
                      files_per_trigger: int | None = None) -> MergeStore:
    """Merge the deliveries not merged yet into the store below ``out_dir``, which is new if none is given."""
    base = out_dir or work_path(spark, "log_deliveries")
    store = delivery_store(f"{base}/store")
    source = table_stream(spark, data_dir, "log_deliveries", LOG_DELIVERIES, glob, files_per_trigger)
    merge_stream(source, lambda batch: merge_deliveries(batch, store), f"{base}/checkpoint")
    return store


def load_log_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None, glob: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Every delivered log line once, as a typed request, however often its sender repeated it.

    Requests without a readable status or time are in the store's quarantine as well.
    """
    return merged_deliveries(spark, data_dir, out_dir, glob, files_per_trigger).read(spark)


_DELIVERIES = PARSED_REQUESTS_SQL.replace("SELECT received_at", "SELECT delivery_id, received_at").replace(
    "FROM access_log", "FROM (SELECT DISTINCT ON (delivery_id) * FROM log_deliveries ORDER BY delivery_id, received_at)")

LOAD_LOG_DELIVERIES_SQL = _DELIVERIES


def hourly_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None, glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Requests, server errors and bytes per server and hour of log time.

    Each batch revises the totals of the buckets that its deliveries belong to, whatever hour they are from.
    """
    return hourly_totals(merged_deliveries(spark, data_dir, out_dir, glob, files_per_trigger).read(spark, "hours"))


HOURLY_TRAFFIC_SQL = f"""
SELECT server, to_timestamp(CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT)) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_errors,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS total_bytes
FROM ({_DELIVERIES}) WHERE ts IS NOT NULL GROUP BY ALL
"""
