"""Log deliveries merged in any order, with repeats, against one pass over all of them."""

import datetime as dt
import os
import shutil

import pytest

from cinder.operators.deliveries import delivery_store, hourly_totals, merge_deliveries
from cinder.plans import logs
from helpers import assert_frames_match


@pytest.mark.parametrize("job,sql", [(logs.load_log_deliveries, logs.LOAD_LOG_DELIVERIES_SQL),
                                     (logs.hourly_traffic, logs.HOURLY_TRAFFIC_SQL)])
def test_one_pass(compare, compare_odd, job, sql):
    assert len(compare(job, sql)) and len(compare_odd(job, sql))


def test_any_split_and_order_with_replays(spark, sf_small, duck, tmp_path):
    table = spark.read.parquet(f"{sf_small}/log_deliveries.parquet")
    parts = table.randomSplit([0.2, 0.5, 0.3], seed=3)  # copies of a delivery fall into different batches
    store = delivery_store(str(tmp_path))
    for part in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        merge_deliveries(part, store, buckets=5)
    requests = duck.execute(logs.LOAD_LOG_DELIVERIES_SQL).df()
    assert_frames_match(store.read(spark).toPandas(), requests)
    assert_frames_match(hourly_totals(store.read(spark, "hours")).toPandas(), duck.execute(logs.HOURLY_TRAFFIC_SQL).df())
    unread = requests[requests.status.isna() | requests.ts.isna()]
    assert sorted(store.read(spark, "quarantine").toPandas().delivery_id) == sorted(unread.delivery_id) != []


# made-up deliveries: the first copy of 7 arrives cut off, and is merged after the whole one
WHOLE = 'h - - [02/Mar/2026:10:20:00 +0530] "GET /a HTTP/1.1" 503 40'


def _batch(spark, *rows):
    day = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(i, day + dt.timedelta(minutes=m), "s", line) for i, m, line in rows],
                                 "delivery_id long, received_at timestamp, server string, line string")


def test_earlier_copy_revises_request_hours_and_quarantine(spark, tmp_path):
    store = delivery_store(str(tmp_path))

    def state():
        return [[tuple(r) for r in store.read(spark, name).collect()] for name in ("hours", "quarantine")]

    merge_deliveries(_batch(spark, (7, 9, "h - - [cut off")), store)
    assert state()[0] == [] and [r[0] for r in state()[1]] == [7]
    merge_deliveries(_batch(spark, (7, 5, WHOLE)), store)
    hour = dt.datetime(2026, 3, 2, 4)
    assert state() == [[("s", hour, 1, 1, 40)], []]  # nothing is left in quarantine
    merge_deliveries(_batch(spark, (7, 8, WHOLE), (8, 1, WHOLE)), store)  # a later copy, and an equal line of its own
    assert state() == [[("s", hour, 2, 2, 80)], []]


def test_resumes_after_a_stop(spark, sf_small, tmp_path):
    source = tmp_path / "in"
    (spark.read.parquet(f"{sf_small}/log_deliveries.parquet").repartition(3).write.parquet(str(tmp_path / "split")))
    os.makedirs(source)
    files = sorted((tmp_path / "split").glob("*.parquet"))
    rows = []
    for turn, file in enumerate(files):
        shutil.copy(file, source / f"lines-{turn}.parquet")
        rows.append(logs.load_log_deliveries(spark, str(source), str(tmp_path / "out"), glob="lines-*.parquet").count())
    assert rows == sorted(set(rows)) and rows[-1] == logs.load_log_deliveries(spark, sf_small).count()
