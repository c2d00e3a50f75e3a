import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from cinder.plans import films, logs, streams, text
from helpers import assert_frames_match


def _split_table(src_dir, table, parts, dest):
    """Write a table's rows, in order, as `parts` numbered files named like the table."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/{table}-{i:03d}.parquet")


def _stage(sf_small, table, parts=3):
    folder = tempfile.mkdtemp(prefix="cinder-stream-src-")
    _split_table(sf_small, table, parts, folder)
    return folder


def _sorted(pdf):
    return pdf.sort_values(list(pdf.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def test_status_counts_equal_batch_after_restart(spark, sf_small, duck):
    src = _stage(sf_small, "access_log", 3)
    out = tempfile.mkdtemp(prefix="cinder-stream-out-")
    # first run sees only two files
    held = f"{src}/access_log-002.parquet"
    os.rename(held, held + ".hold")
    streams.stream_status_counts(spark, src, out, glob="access_log-*.parquet",
                                 files_per_trigger=1)
    os.rename(held + ".hold", held)
    got = streams.stream_status_counts(spark, src, out, glob="access_log-*.parquet",
                                       files_per_trigger=1).toPandas()
    want = duck.execute(f"SELECT status, count(*) AS n FROM ({logs.PARSED_REQUESTS_SQL}) GROUP BY status").df()
    assert_frames_match(_sorted(got), _sorted(want))


def test_top_urls_equal_batch(spark, sf_small, duck):
    src = _stage(sf_small, "access_log", 2)
    got = streams.stream_top_urls(spark, src, glob="access_log-*.parquet",
                                  files_per_trigger=1).toPandas()
    want = duck.execute(f"""
        WITH w AS (SELECT endpoint, to_timestamp(CAST(floor(epoch(received_at) / 10) * 10 - 10 * k
                                                  AS BIGINT)) AS window_start
                   FROM ({logs.PARSED_REQUESTS_SQL}) CROSS JOIN (VALUES (0), (1), (2)) AS o(k))
        SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint,
               count(*) AS n FROM w GROUP BY window_start, endpoint""").df()
    assert_frames_match(_sorted(got), _sorted(want))
    assert got["n"].is_monotonic_decreasing


def test_top_films_equal_batch(spark, sf_small):
    src = _stage(sf_small, "ratings", 3)
    # the catalogue is static: give the stream folder its own copy
    _split_table(sf_small, "films", 1, src)
    os.rename(f"{src}/films-000.parquet", f"{src}/films.parquet")
    got = streams.stream_top_films(spark, src, glob="ratings-*.parquet",
                                   files_per_trigger=1).toPandas()
    want = films.top_films_then_named(spark, sf_small).toPandas()
    assert_frames_match(got, want, ordered=True)


def test_hashtags_equal_batch_after_restart(spark, sf_small):
    src = _stage(sf_small, "posts", 3)
    out = tempfile.mkdtemp(prefix="cinder-stream-out-")
    held = f"{src}/posts-002.parquet"
    os.rename(held, held + ".hold")
    streams.stream_hashtag_counts(spark, src, out, glob="posts-*.parquet", files_per_trigger=1)
    os.rename(held + ".hold", held)
    got = streams.stream_hashtag_counts(spark, src, out, glob="posts-*.parquet",
                                        files_per_trigger=1).toPandas()
    want = text.hashtag_counts_by_topic(spark, sf_small).toPandas()
    assert_frames_match(_sorted(got), _sorted(want))


def test_parse_stream_exactly_once(spark, sf_small):
    src = _stage(sf_small, "access_log", 3)
    out = tempfile.mkdtemp(prefix="cinder-stream-out-")
    held = f"{src}/access_log-002.parquet"
    os.rename(held, held + ".hold")
    streams.stream_parse_access_log(spark, src, out, glob="access_log-*.parquet",
                                    files_per_trigger=1)
    os.rename(held + ".hold", held)
    got = streams.stream_parse_access_log(spark, src, out, glob="access_log-*.parquet",
                                          files_per_trigger=1).toPandas()
    want = logs.parsed_requests(spark, sf_small).toPandas()
    assert_frames_match(_sorted(got), _sorted(want))
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    # replaying a batch replaces its partition instead of appending again
    from cinder.streaming.core import write_batch_split
    replay = tempfile.mkdtemp(prefix="cinder-replay-") + "/t"
    batch = spark.read.parquet(f"{out}/requests").where("batch_id = 0").drop("batch_id")
    n = batch.count()
    for _ in range(2):
        write_batch_split(batch, 0, {replay: lambda b: b})
    write_batch_split(batch.limit(5), 1, {replay: lambda b: b})
    assert spark.read.parquet(replay).count() == n + 5
    assert quarantine == int(((want.status.isna()) | (want.ts.isna())).sum())


def test_raw_log_text_stream(spark):
    from cinder.streaming.core import line_stream, publish_complete, run_to_end
    from cinder.streaming.jobs import arrival_window_counts, stamp_arrival, status_counts
    src = tempfile.mkdtemp(prefix="cinder-logtext-")
    # made-up log lines, one damaged, spread over two files
    with open(f"{src}/a.log", "w") as f:
        f.write('h1 - - [02/Jan/2024:10:00:05 -0500] "GET /x HTTP/1.1" 200 512\n'
                'h2 - - [02/Jan/2024:10:00:06 -0500] "GET /y HTTP/1.1" 404 7\n')
    with open(f"{src}/b.log", "w") as f:
        f.write('h3 - - [02/Jan/2024:10:00:07 -0500] "GET /x HTTP/1.1" 200 -\ngarbage')
    out = tempfile.mkdtemp(prefix="cinder-logtext-out-")
    lines = line_stream(spark, src, files_per_trigger=1)
    run_to_end(publish_complete(status_counts(lines), f"{out}/status", f"{out}/ck1"))
    got = {r.status: r.n for r in spark.read.parquet(f"{out}/status").collect()}
    assert got == {200: 2, 404: 1, None: 1}
    stamped = stamp_arrival(line_stream(spark, src))
    run_to_end(publish_complete(arrival_window_counts(stamped, "arrived_at"), f"{out}/urls",
                                f"{out}/ck2"))
    urls = spark.read.parquet(f"{out}/urls")
    assert urls.groupBy().sum("n").first()[0] == 3 * 4


def test_watermarked_windows_append_closed_windows(spark, sf_small):
    from cinder.functions.logs import parse_access_log
    from cinder.operators.windows import sliding_counts
    from cinder.sources.tables import ACCESS_LOG
    from cinder.streaming.core import append_files, file_stream, run_to_end
    src = _stage(sf_small, "access_log", 3)
    out = tempfile.mkdtemp(prefix="cinder-wm-")
    stream = file_stream(spark, src, ACCESS_LOG, "access_log-*.parquet", 1)
    counts = sliding_counts(parse_access_log(stream), "ts", "endpoint", watermark="1 day")
    run_to_end(append_files(counts, f"{out}/t", f"{out}/ck"))
    got = spark.read.parquet(f"{out}/t")
    batch = sliding_counts(logs.parsed_requests(spark, sf_small), "ts", "endpoint")
    assert got.count() > 0
    # every emitted (closed) window carries its final count
    assert got.exceptAll(batch).count() == 0


def test_complete_mode_to_named_memory_sink(spark, sf_small):
    from cinder.sources.tables import ACCESS_LOG
    from cinder.streaming.core import file_stream, publish_complete, run_to_end
    from cinder.streaming.jobs import status_counts
    src = _stage(sf_small, "access_log", 2)
    ck = tempfile.mkdtemp(prefix="cinder-mem-")
    lines = file_stream(spark, src, ACCESS_LOG, "access_log-*.parquet", 1)
    run_to_end(publish_complete(status_counts(lines), None, ck, name="status_live", sink="memory"))
    total = spark.sql("SELECT sum(n) AS t FROM status_live").first().t
    assert total == spark.read.parquet(f"{sf_small}/access_log.parquet").count()


# made-up log lines, one of them empty, for the test
RAW = ['h - - [02/Mar/2026:10:00:00 +0000] "GET /é HTTP/1.1" 200 1', "", 'h - - [cut', RAW_OK := 'x - - [x] "GET /a" 404 -']


def test_raw_files_counted_once_across_restarts(spark, tmp_path):
    folder, out = tmp_path / "logs", str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.log").write_text("\n".join(RAW) + "\n", encoding="utf-8")
    first = streams.log_files_status(spark, str(folder), out).collect()
    assert sorted(map(tuple, first), key=str) == [(200, 1), (404, 1), (None, 2)]
    (folder / "b.log").write_text(f"{RAW_OK}\n{RAW_OK}\n")
    second = streams.log_files_status(spark, str(folder), out).collect()
    assert sorted(map(tuple, second), key=str) == [(200, 1), (404, 3), (None, 2)]


def test_urls_by_the_clock_of_the_run(spark, tmp_path):
    (tmp_path / "a.log").write_text("\n".join(RAW + [RAW_OK]) + "\n", encoding="utf-8")
    began = dt.datetime.now(dt.timezone.utc).timestamp()
    rows = streams.top_urls_by_clock(spark, str(tmp_path)).collect()
    ended = dt.datetime.now(dt.timezone.utc).timestamp()
    assert [r.n for r in rows] == [2] * 6 + [1] * 3  # three windows for each of /a, no endpoint, and /é
    for r in rows:
        start, end = (t.replace(tzinfo=dt.timezone.utc).timestamp() for t in (r.window_start, r.window_end))
        assert end - start == 30 and start % 10 == 0 and start <= ended and end > began
