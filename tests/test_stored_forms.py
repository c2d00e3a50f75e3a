"""Tables stored as folders, empty tables, damaged numbers and other encodings."""

import pytest

from cinder.plans import films, splits, streams
from cinder.sources import text


def _copy(spark, source, target, tables, parts):
    for name in tables:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.limit(0) if parts == 0 else df.repartition(parts)).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    folder = _copy(spark, sf_small, tmp_path, ["access_log", "ratings"], 3)
    for job in (streams.stream_status_counts, films.current_ratings):
        assert _rows(job(spark, folder)) == _rows(job(spark, sf_small)) != []


def test_jobs_accept_empty_tables(spark, sf_small, tmp_path):
    folder = _copy(spark, sf_small, tmp_path, ["access_log", "ratings"], 0)
    for job in (splits.holdout_per_user, splits.kfold_splits, streams.stream_parse_access_log, films.current_ratings):
        assert job(spark, folder).count() == 0


def test_malformed_number_fails_without_its_column(spark, tmp_path):
    (tmp_path / "people.csv").write_text("1,Ann,33,4\n2,Bob,3x,5\n")
    people = text.read_people(spark, str(tmp_path / "people.csv"))
    for read in (people.count, people.select("name").collect):
        with pytest.raises(Exception, match="people.csv"):
            read()


@pytest.mark.parametrize("dialect,line", [("pipe", "1|Café|Drama"), ("colons", "1::Café::Drama"),
                                          ("comma", "movieId,title,genres\n1,Café,Drama")])
def test_latin_catalogue(spark, tmp_path, dialect, line):
    (tmp_path / "films").write_bytes((line + "\n").encode("latin-1"))
    rows = text.read_catalog(spark, str(tmp_path / "films"), dialect, "ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [(1, "Café")]
