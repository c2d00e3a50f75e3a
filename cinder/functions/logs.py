"""Parsing of Common Log Format lines into typed request fields.

``host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path PROTOCOL" status size ...``

Each field is extracted on its own, so a truncated or damaged line still yields the fields
that are present; a missing field is NULL. Trailing referrer and agent fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST = r"^([^ ]+) "
TIME = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
STATUS = r"^ (\d{3})(?:[^0-9]|$)"
SIZE = r"^ \d{3} (\d+)"

PARSED_COLUMNS = ["received_at", "server", "host", "ts", "method", "endpoint", "protocol",
                  "status", "content_size"]


def _group(c: Column, pattern: str) -> Column:
    value = F.regexp_extract(c, pattern, 1)
    return F.when(F.length(value) > 0, value)


def request_fields(line: Column, quoted: Column) -> dict[str, Column]:
    """Column expressions for host, ts, method, endpoint, protocol, status and size.

    ``quoted`` is the line cut at its first two double quotes: what stands before the request, the request, and the
    rest. A line without two quotes has no request, status or size.
    """
    parts = F.split(F.when(F.size(quoted) == 3, quoted[1]), " ")
    rest = F.get(quoted, 2)
    return {
        "host": _group(line, HOST),
        "ts": F.try_to_timestamp(_group(line, TIME), F.lit(TIME_FORMAT)),
        "method": F.get(parts, 0),
        "endpoint": F.get(parts, 1),
        "protocol": F.get(parts, 2),
        "status": _group(rest, STATUS).try_cast("int"),
        "content_size": _group(rest, SIZE).try_cast("bigint"),
    }


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed request rows, one per input row; extra input columns are kept in front."""
    keep = [c for c in lines.columns if c != line_col]
    fields = request_fields(F.col(line_col), F.col("_quoted"))
    return lines.withColumn("_quoted", F.split(line_col, '"', 3)).select(*keep, *[v.alias(k) for k, v in fields.items()])
