"""Shared fixtures and result comparison for the test suites."""

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["ratings", "films", "people", "readings", "purchases", "book_lines", "posts",
          "heroes", "appearances", "access_log", "points", "reading_reports", "log_deliveries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cinder-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .appName("cinder-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(v)
    return v


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
    return out


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False,
                        rtol: float = 1e-9):
    a, b = _normalize(spark_pdf), _normalize(duck_pdf)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        keys = list(a.columns)
        a = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
        b = b.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            x = a[c].astype(float).to_numpy()
            y = b[c].astype(float).to_numpy()
            both_nan = pd.isna(x) & pd.isna(y)
            close = abs(x - y) <= rtol * (abs(y) + 1e-12) + 1e-12
            assert (both_nan | close).all(), f"column {c} differs"
        else:
            left = a[c].astype(object).where(a[c].notna(), None).tolist()
            right = b[c].astype(object).where(b[c].notna(), None).tolist()
            assert left == right, f"column {c} differs"


@pytest.fixture(scope="session")
def compare(spark, duck, sf_small):
    def run(job, sql, ordered=False, rtol=1e-9, **kwargs):
        got = job(spark, sf_small, **kwargs).toPandas()
        want = duck.execute(sql).df()
        assert_frames_match(got, want, ordered=ordered, rtol=rtol)
        return got
    return run


@pytest.fixture(scope="session")
def compare_odd(spark):
    """Like ``compare`` but on the small tables full of nulls, repeats and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")

    def run(job, sql, ordered=False, rtol=1e-9):
        got = job(spark, odd).toPandas()
        assert_frames_match(got, con.execute(sql).df(), ordered=ordered, rtol=rtol)
        return got
    return run
