"""Social-network members and customer spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators.ranking import global_row_number, top_k_per_group
from cinder.operators.relational import decimal_total_by_key, histogram, mean_by_key, run_sql
from cinder.operators.similarity import blocked_sides
from cinder.session import work_path
from cinder.sources.sinks import write_lines
from cinder.sources.tables import read_table

TEEN_MIN_AGE = 13
TEEN_MAX_AGE = 19
COMPANIONS = 10


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count and number of people per age, ages ascending."""
    people = read_table(spark, data_dir, "people")
    return (mean_by_key(people, "age", "num_friends", "avg_friends", "n_people")
            .orderBy("age"))


FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS avg_friends, count(*) AS n_people FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""


def teens_sql(spark: SparkSession, data_dir: str, view_name: str = "people") -> DataFrame:
    """People aged 13 to 19 inclusive, selected with SQL over a named view."""
    people = read_table(spark, data_dir, "people")
    return run_sql(spark,
                   f"SELECT person_id, name, age, num_friends FROM {view_name} "
                   f"WHERE age BETWEEN {TEEN_MIN_AGE} AND {TEEN_MAX_AGE}",
                   {view_name: people})


TEENS_SQL_SQL = f"""
SELECT person_id, name, age, num_friends FROM people
WHERE age BETWEEN {TEEN_MIN_AGE} AND {TEEN_MAX_AGE}
"""


def people_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age value (NULL its own row), ages ascending, NULL first."""
    return histogram(read_table(spark, data_dir, "people"), "age", "n")


PEOPLE_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    return decimal_total_by_key(purchases, "customer_id", "amount", "total")


def total_spent_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal spend per customer, smallest total first."""
    return _totals(spark, data_dir).orderBy("total", "customer_id")


TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id ORDER BY total, customer_id
"""


def spend_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """'Customer <id>\\t<total>$' lines numbered in spend order; also written as text."""
    totals = _totals(spark, data_dir)
    line = F.concat(F.lit("Customer "), F.col("customer_id").cast("string"), F.lit("\t"),
                    F.col("total").cast("string"), F.lit("$"))
    numbered = global_row_number(totals, [F.col("total").asc(), F.col("customer_id").asc()],
                                 "pos")
    report = numbered.select("pos", line.alias("line")).orderBy("pos")
    write_lines(report, "line", out_dir or work_path(spark, "spend_report"))
    return report


SPEND_REPORT_SQL = """
WITH t AS (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
           FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY total, customer_id) AS pos,
       'Customer ' || customer_id || chr(9) || CAST(total AS VARCHAR) || '$' AS line
FROM t ORDER BY pos
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the ten products that most of its buyers bought too, with confidence and lift.

    A buyer paid a positive amount at least once; refunds and repeated rows add nothing.
    """
    bought = (read_table(spark, data_dir, "purchases").where(F.col("amount") > 0)
              .select("customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    customers = bought.select(F.count_distinct("customer_id")).scalar()
    left, right = blocked_sides(bought, "customer_id", "product_id")
    both = (left.join(right.withColumnRenamed("product_id", "other_id"), ["customer_id", "bi", "bj"])
            .where(F.col("product_id") < F.col("other_id"))
            .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("n_both")))
    swapped = both.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "n_both")
    pairs = both.unionByName(swapped).join(
        buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
    best = top_k_per_group(pairs, ["product_id"], [F.col("n_both").desc(), F.col("other_buyers").asc(),
                                                   F.col("other_id").asc()], COMPANIONS)
    confidence = F.col("n_both") / F.col("buyers")
    return best.join(buyers, "product_id").select(
        "product_id", "rank", "other_id", "n_both", confidence.alias("confidence"),
        (confidence / (F.col("other_buyers") / customers)).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE amount > 0),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS n_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id
         ORDER BY n_both DESC, o.buyers, other_id) AS INTEGER) AS rank, other_id, n_both,
       n_both / n.buyers AS confidence,
       n_both / n.buyers / (o.buyers / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM p JOIN n USING (product_id) JOIN n o ON o.product_id = other_id QUALIFY rank <= {COMPANIONS}
"""
