"""Property tests: distributed numbering and folds agree with a direct computation."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinder.operators.ranking import global_row_number, row_number_within

ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.integers(0, 2)),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_row_number_within_matches_pandas(spark, rows, parts):
    df = spark.createDataFrame(rows, "g long, a long, b long").repartition(parts)
    got = row_number_within(df, ["g"], [F.col("a").asc(), F.col("b").desc()], "rn").toPandas()
    want = pd.DataFrame(rows, columns=["g", "a", "b"]).sort_values(
        ["g", "a", "b"], ascending=[True, True, False], kind="stable")
    want["rn"] = want.groupby("g").cumcount() + 1
    key = ["g", "rn"]
    a = got.sort_values(key).reset_index(drop=True)[["g", "a", "b", "rn"]]
    b = want.sort_values(key).reset_index(drop=True)[["g", "a", "b", "rn"]]
    assert a.astype("int64").equals(b.astype("int64"))


@SETTINGS
@given(rows=ROWS)
def test_global_row_number_is_a_permutation_in_order(spark, rows):
    df = spark.createDataFrame(rows, "g long, a long, b long")
    got = global_row_number(df, [F.col("a").asc(), F.col("g").asc()], "seq").toPandas()
    assert sorted(got["seq"]) == list(range(1, len(rows) + 1))
    ordered = got.sort_values("seq")
    assert ordered[["a", "g"]].apply(tuple, axis=1).is_monotonic_increasing


def _as_micros(pdf):
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            col = col.dt.tz_convert("UTC") if col.dt.tz is not None else col.dt.tz_localize("UTC")
            out[c] = (col - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    return out


def test_time_jobs_ignore_session_time_zone(spark, duck, sf_small):
    from pyspark.sql import types as T

    from cinder.plans import logs, splits
    from helpers import assert_frames_match
    cases = [(logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
             (logs.endpoint_sliding_counts, logs.ENDPOINT_SLIDING_COUNTS_SQL),
             (logs.request_sessions, logs.REQUEST_SESSIONS_SQL),
             (splits.kfold_splits, splits.KFOLD_SPLITS_SQL)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job, sql in cases:
            df = job(spark, sf_small)
            # compare instants, not their rendering in the session zone
            stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
            got = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c)
                              for c in df.columns]).toPandas()
            assert_frames_match(got, _as_micros(duck.execute(sql).df()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
