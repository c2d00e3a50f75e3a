"""Log lines that their senders deliver again after failures.

Every line has a delivery id that it keeps when it is sent again. The store holds each delivery once, as it first
arrived, whatever order its copies are merged in. Beside the requests it keeps the unreadable ones apart, and
totals per server and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.logs import parse_access_log
from cinder.operators.merge import MergeStore, View

REQUEST_COLUMNS = ["delivery_id", "received_at", "server", "host", "ts", "method", "endpoint", "protocol", "status",
                   "content_size"]
REQUEST_SCHEMA = ("delivery_id long, received_at timestamp, server string, host string, ts timestamp, method string, "
                  "endpoint string, protocol string, status int, content_size long")
HOUR_SCHEMA = "server string, hour_start timestamp, n_requests long, n_errors long, total_bytes long"
NEIGHBOURING_IDS = 16  # bits: so many ids in a row share a bucket, and recent deliveries touch few buckets


def first_arrivals(versions: DataFrame) -> DataFrame:
    """Each delivery as it was received first."""
    about = [c for c in REQUEST_COLUMNS if c != "delivery_id"]
    first = versions.groupBy("bucket", "delivery_id").agg(F.min(F.struct(*about)).alias("first"))
    return first.select("delivery_id", "first.*", "bucket")


def unreadable(requests: DataFrame) -> DataFrame:
    """Requests whose status or time could not be read."""
    return requests.where(F.col("status").isNull() | F.col("ts").isNull())


def totals_by_hour(requests: DataFrame, *more_keys: str) -> DataFrame:
    """Requests, server errors and bytes per server and UTC hour of the log's own time."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return requests.where(F.col("ts").isNotNull()).groupBy("server", hour.alias("hour_start"), *more_keys).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status").between(500, 599)).alias("n_errors"),
        F.coalesce(F.sum("content_size"), F.lit(0)).alias("total_bytes"))


def delivery_store(path: str) -> MergeStore:
    """Requests by delivery id, with the tables ``quarantine`` and ``hours`` (totals of each bucket)."""
    return MergeStore(path, F.shiftright("delivery_id", NEIGHBOURING_IDS), REQUEST_SCHEMA,
                      View(REQUEST_SCHEMA, first_arrivals),
                      {"quarantine": View(REQUEST_SCHEMA, unreadable),
                       "hours": View(HOUR_SCHEMA, lambda requests: totals_by_hour(requests, "bucket"))})


def merge_deliveries(batch: DataFrame, store: MergeStore, buckets: int | None = None) -> None:
    """Parse raw deliveries (delivery_id, received_at, server, line) and merge them into the store."""
    store.merge(parse_access_log(batch).select(*REQUEST_COLUMNS), buckets)


def hourly_totals(hours: DataFrame) -> DataFrame:
    """(server, hour_start, n_requests, n_errors, total_bytes) over all buckets."""
    return hours.groupBy("server", "hour_start").agg(
        *[F.sum(c).alias(c) for c in ("n_requests", "n_errors", "total_bytes")])
