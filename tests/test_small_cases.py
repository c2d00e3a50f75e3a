"""Small hand-made inputs with answers worked out by hand."""

from pyspark.sql import functions as F

from cinder.operators.relational import decimal_total_by_key, histogram, mean_by_key
from cinder.sources import text as readers


def test_friends_by_age_and_teen_range(spark):
    # made-up (age, friends) rows
    df = spark.createDataFrame([(12, 5), (13, 10), (19, 1), (19, 4), (20, 7), (None, 3), (30, None)],
                               "age int, num_friends int")
    got = {r.age: (r.mean, r.n) for r in mean_by_key(df, "age", "num_friends").collect()}
    assert got == {12: (5.0, 1), 13: (10.0, 1), 19: (2.5, 2), 20: (7.0, 1)}
    assert df.where(F.col("age").between(13, 19)).count() == 3


def test_spend_totals_order(spark):
    df = spark.createDataFrame([(1, 10, 0.10), (1, 11, 0.20), (2, 10, 0.25), (3, 10, None)],
                               "customer_id long, product_id long, amount double")
    got = decimal_total_by_key(df, "customer_id", "amount").orderBy("total", "customer_id")
    assert [(r.customer_id, str(r.total)) for r in got.collect()] == [(2, "0.25"), (1, "0.30")]


def test_rating_histogram_and_popularity(spark):
    rows = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 1.0), (2, 10, 3.0), (2, 20, 3.0),
            (3, 10, 4.0), (3, 30, 2.0), (4, 20, 5.0), (5, 40, 0.0), (5, 10, 2.0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    assert [(r.rating, r.n) for r in histogram(df, "rating").collect()] == [
        (0.0, 1), (1.0, 1), (2.0, 2), (3.0, 2), (4.0, 2), (5.0, 2)]
    pop = {r.item_id: r["count"] for r in df.groupBy("item_id").count().collect()}
    assert pop == {10: 4, 20: 3, 30: 2, 40: 1}


def test_quoted_comma_catalogue(spark, tmp_path):
    path = tmp_path / "movies.csv"
    # made-up catalogue: a header, a quoted title with a comma, a doubled inner quote
    path.write_text('movieId,title,genres\n7,"Long Road, The",Drama\n8,"A ""Quoted"" One",'
                    '(no genres listed)\n')
    got = sorted(map(tuple, readers.read_catalog(spark, str(path), "comma").collect()))
    assert got == [(7, "Long Road, The"), (8, 'A "Quoted" One')]


def test_colon_catalogue_title_ending_in_colon(spark, tmp_path):
    path = tmp_path / "movies.dat"
    path.write_text("5::Part:::Drama|Comedy\n6:::Lead::Horror\n")
    got = sorted(map(tuple, readers.read_catalog(spark, str(path), "colons").collect()))
    assert got == [(5, "Part:"), (6, ":Lead")]
