import datetime as dt


from cinder.functions.logs import parse_access_log
from cinder.operators.windows import sliding_counts
from cinder.plans import logs


def _lines(spark, lines):
    return spark.createDataFrame([(dt.datetime(2024, 1, 2), "s", l) for l in lines],
                                 "received_at timestamp, server string, line string")


# made-up log lines, including damaged ones, for the test
SAMPLE = [
    'a.example.org - - [02/Jan/2024:10:00:05 -0500] "GET /x HTTP/1.1" 200 512',
    '192.0.2.1 - - [02/Jan/2024:15:00:10 +0000] "GET /x HTTP/1.1" 200 -',
    'localhost - - [02/Jan/2024:10:00:31 -0500] "GET /y" 404 7',
    "garbage",
    "",
    '10.0.0.1 - - [02/Jan/2024:10:00:31 +0530] "GET /z HT',
    'h - - [31/Feb/2024:10:00:31 +0000] "GET /w HTTP/1.0" 200 123456789012345678901234567890',
]


def test_parse_small_case(spark):
    rows = parse_access_log(_lines(spark, SAMPLE)).collect()
    assert rows[0].host == "a.example.org" and rows[0].status == 200
    assert rows[0].ts == dt.datetime(2024, 1, 2, 15, 0, 5)
    assert rows[0].content_size == 512 and rows[0].protocol == "HTTP/1.1"
    assert rows[1].content_size is None and rows[1].status == 200
    assert rows[2].protocol is None and rows[2].status == 404 and rows[2].content_size == 7
    assert all(getattr(rows[3], c) is None for c in
               ["host", "ts", "method", "endpoint", "protocol", "status", "content_size"])
    assert rows[4].host is None and rows[4].status is None
    assert rows[5].host == "10.0.0.1" and rows[5].method is None
    assert rows[5].ts == dt.datetime(2024, 1, 2, 4, 30, 31)
    assert rows[6].ts is None and rows[6].status == 200 and rows[6].content_size is None


def test_sliding_small_case(spark):
    parsed = parse_access_log(_lines(spark, SAMPLE))
    got = sliding_counts(parsed, "ts", "endpoint").toPandas()
    x = got[got.endpoint == "/x"].sort_values("window_start")
    assert x["n"].tolist() == [1, 2, 2, 1]
    assert x["window_start"].dt.strftime("%H:%M:%S").tolist() == [
        "14:59:40", "14:59:50", "15:00:00", "15:00:10"]
    assert got[got.endpoint == "/y"]["n"].tolist() == [1, 1, 1]


def test_parse_matches_sql(compare):
    compare(logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL)


def test_windows_match_sql(compare):
    compare(logs.endpoint_sliding_counts, logs.ENDPOINT_SLIDING_COUNTS_SQL)
    compare(logs.top_urls_per_window, logs.TOP_URLS_PER_WINDOW_SQL)


def test_approx_hosts_within_bound(spark, sf_small, duck):
    got = logs.approx_distinct_hosts_per_endpoint(spark, sf_small).toPandas()
    exact = duck.execute(
        f"SELECT endpoint, count(DISTINCT host) AS n FROM ({logs.PARSED_REQUESTS_SQL}) "
        "WHERE endpoint IS NOT NULL GROUP BY endpoint").df()
    m = got.merge(exact, on="endpoint", how="outer")
    assert len(m) == len(got) == len(exact)
    bad = m[(m.est_hosts - m.n).abs() > 0.05 * m.n]
    assert bad.empty, bad.head(20).to_string()


def test_sessions_small_case(spark):
    from cinder.operators.windows import sessions
    # made-up (host, minute) visits: gaps of 31 minutes split, exactly 30 do not
    rows = [("a", 0), ("a", 10), ("a", 41), ("a", 71), ("a", 71), ("b", 5), ("b", 200),
            ("a", 130), (None, 3)]
    df = spark.createDataFrame(
        [(h, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)) for h, m in rows],
        "host string, ts timestamp")
    got = sorted((r.host, r.ts.hour * 60 + r.ts.minute, r.session)
                 for r in sessions(df, "host", "ts", 1800, 3600).collect())
    assert got == [("a", 0, 1), ("a", 10, 1), ("a", 41, 2), ("a", 71, 2), ("a", 71, 2),
                   ("a", 130, 3), ("b", 5, 1), ("b", 200, 2)]


def test_sessions_bucket_size_does_not_matter(spark, sf_small):
    from cinder.operators.windows import sessions
    parsed = logs.parsed_requests(spark, sf_small).select("host", "ts")
    a = sessions(parsed, "host", "ts", 1800, 3600)
    b = sessions(parsed, "host", "ts", 1800, 60)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_request_sessions_match_sql(compare):
    got = compare(logs.request_sessions, logs.REQUEST_SESSIONS_SQL)
    assert len(got) > 0
