"""Streaming jobs run over a table's file as a file stream until all input is consumed.

Each job streams ``<table>.parquet`` from the data folder with the table's declared
schema, keeps its checkpoint and result tables under the session's checkpoint folder, and
returns the published result. Passing the same ``out_dir`` again resumes from the
checkpoint instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators.dimensions import film_titles
from cinder.plans.logs import PARSED_REQUESTS_SQL, unparsed
from cinder.session import work_path
from cinder.sources.tables import SCHEMAS, read_table
from cinder.streaming import jobs
from cinder.streaming.core import (append_split, line_stream, publish_complete, read_appended, run_to_end,
                                   table_stream)


def _source(spark: SparkSession, folder: str, table: str, glob: str | None,
            files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, folder, table, SCHEMAS[table], glob, files_per_trigger)


def stream_status_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         glob: str | None = None, files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Running request count per HTTP status over a stream of log lines."""
    base = out_dir or work_path(spark, "stream_status_counts")
    lines = _source(spark, data_dir, "access_log", glob, files_per_trigger)
    run_to_end(publish_complete(jobs.status_counts(lines), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(F.col("status").cast("int"), "n")


def stream_top_urls(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Endpoint counts in sliding arrival-time windows, ranked across all windows."""
    base = out_dir or work_path(spark, "stream_top_urls")
    lines = _source(spark, data_dir, "access_log", glob, files_per_trigger)
    run_to_end(publish_complete(jobs.arrival_window_counts(lines), f"{base}/table",
                                f"{base}/checkpoint"))
    return (spark.read.parquet(f"{base}/table")
            .orderBy(F.desc("n"), "window_start", "endpoint"))


def stream_top_films(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     glob: str | None = None, files_per_trigger: int | None = None,
                     k: int = 10) -> DataFrame:
    """Running top-k films of a rating stream, then only those in the static catalogue."""
    base = out_dir or work_path(spark, "stream_top_films")
    ratings = _source(spark, data_dir, "ratings", glob, files_per_trigger)
    titles = film_titles(read_table(spark, data_dir, "films"))
    query = publish_complete(jobs.film_counts(ratings), f"{base}/table", f"{base}/checkpoint",
                             finish=lambda counts: jobs.top_films_then_named(counts, titles, k))
    run_to_end(query)
    return spark.read.parquet(f"{base}/table").orderBy(F.desc("n_ratings"), "item_id")


def stream_hashtag_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          glob: str | None = None, files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Running per-topic first-hashtag counts over a stream of posts."""
    base = out_dir or work_path(spark, "stream_hashtag_counts")
    posts = _source(spark, data_dir, "posts", glob, files_per_trigger)
    run_to_end(publish_complete(jobs.topic_hashtag_counts(posts), f"{base}/table",
                                f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").orderBy("topic", F.desc("n"), "hashtag")


def stream_parse_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            glob: str | None = None, files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Append parsed requests to a table and unparsed lines to a quarantine, exactly once."""
    base = out_dir or work_path(spark, "stream_parse_access_log")
    parsed = jobs.parsed_lines(_source(spark, data_dir, "access_log", glob, files_per_trigger))
    outputs = {f"{base}/requests": lambda batch: batch,
               f"{base}/quarantine": unparsed}
    run_to_end(append_split(parsed, outputs, f"{base}/checkpoint"))
    return read_appended(spark, f"{base}/requests", parsed.schema)


def log_files_status(spark: SparkSession, folder: str, out_dir: str | None = None, glob: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Running request count per HTTP status over the raw text files that appear in ``folder``."""
    base = out_dir or work_path(spark, "log_files_status")
    lines = line_stream(spark, folder, glob, files_per_trigger)
    run_to_end(publish_complete(jobs.status_counts(lines), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema("status int, n long").parquet(f"{base}/table")


def top_urls_by_clock(spark: SparkSession, folder: str, out_dir: str | None = None, glob: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Endpoints of raw log files, ranked by requests in sliding windows of the time at which each line is handled."""
    base = out_dir or work_path(spark, "top_urls_by_clock")
    lines = jobs.stamp_arrival(line_stream(spark, folder, glob, files_per_trigger))
    counts = jobs.arrival_window_counts(lines, "arrived_at")
    run_to_end(publish_complete(counts, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").orderBy(F.desc("n"), "window_start", "endpoint")


STREAM_STATUS_COUNTS_SQL = (
    f"SELECT status, count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY status")

STREAM_TOP_URLS_SQL = f"""
WITH w AS (SELECT endpoint,
                  to_timestamp(CAST(floor(epoch(received_at) / 10) * 10 - 10 * k AS BIGINT))
                    AS window_start
           FROM ({PARSED_REQUESTS_SQL}) CROSS JOIN (VALUES (0), (1), (2)) AS o(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint, count(*) AS n
FROM w GROUP BY window_start, endpoint ORDER BY n DESC, window_start, endpoint
"""
