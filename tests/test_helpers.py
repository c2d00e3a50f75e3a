import tempfile
from cinder.operators.relational import lookup, run_sql
from cinder.streaming.jobs import stamp_arrival


def test_run_sql_and_lookup(spark):
    people = spark.createDataFrame([(1, "a", 13), (2, "b", 20)], "id long, name string, age int")
    got = run_sql(spark, "SELECT id FROM folk WHERE age BETWEEN 13 AND 19", {"folk": people})
    assert [r.id for r in got.collect()] == [1]
    names = spark.createDataFrame([(1, "z"), (1, "y")], "id long, name string")
    keys = spark.createDataFrame([(1,), (3,)], "id long")
    assert sorted(map(tuple, lookup(names, "id", "name", keys).collect())) == [(1, "y"), (3, None)]


def test_command_line_runner(spark, sf_small, tmp_path):
    from cinder.__main__ import main
    out = str(tmp_path / "deg")
    main(["heroes.hero_degrees", sf_small, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_with_features_vector(spark):
    from cinder.sources.text import with_features
    row = with_features(spark.createDataFrame([(1.0, 2.5)], "label double, x double")).first()
    assert row.features.toArray().tolist() == [2.5]
