"""Weather station temperature extremes.

A reading matches an element when its code contains the element name as a case-sensitive
substring, so padded codes such as ' TMIN' match and lower-case 'tmin' does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.math import tenths_to_celsius
from cinder.operators.relational import filter_contains
from cinder.session import work_path
from cinder.sources.sinks import format_report, write_lines
from cinder.sources.tables import read_table


def _matching(readings: DataFrame, element: str) -> DataFrame:
    return filter_contains(readings, "element", element).where(F.col("value").isNotNull())


def station_extreme(readings: DataFrame, element: str, how: str, name: str) -> DataFrame:
    """min or max matching value per station, in degrees Celsius."""
    fn = {"min": F.min, "max": F.max}[how]
    return (_matching(readings, element).groupBy("station")
            .agg(tenths_to_celsius(fn("value")).alias(name)))


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_extreme(read_table(spark, data_dir, "readings"), "TMIN", "min", "min_celsius")


MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station, min(value) * 0.1 AS min_celsius FROM readings
WHERE contains(element, 'TMIN') AND value IS NOT NULL GROUP BY station
"""


def max_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_extreme(read_table(spark, data_dir, "readings"), "TMAX", "max", "max_celsius")


MAX_TEMPERATURE_BY_STATION_SQL = """
SELECT station, max(value) * 0.1 AS max_celsius FROM readings
WHERE contains(element, 'TMAX') AND value IS NOT NULL GROUP BY station
"""


def station_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN, highest TMAX and their spread per station, in one pass over readings."""
    readings = read_table(spark, data_dir, "readings")
    present = F.col("value").isNotNull()
    is_min = F.col("element").contains("TMIN") & present
    is_max = F.col("element").contains("TMAX") & present
    agg = (readings.where(is_min | is_max).groupBy("station")
           .agg(tenths_to_celsius(F.min(F.when(is_min, F.col("value")))).alias("min_celsius"),
                tenths_to_celsius(F.max(F.when(is_max, F.col("value")))).alias("max_celsius")))
    return agg.withColumn("spread_celsius", F.col("max_celsius") - F.col("min_celsius"))


STATION_TEMPERATURE_RANGE_SQL = """
SELECT station, min(value) FILTER (WHERE contains(element, 'TMIN')) * 0.1 AS min_celsius,
       max(value) FILTER (WHERE contains(element, 'TMAX')) * 0.1 AS max_celsius,
       max(value) FILTER (WHERE contains(element, 'TMAX')) * 0.1
         - min(value) FILTER (WHERE contains(element, 'TMIN')) * 0.1 AS spread_celsius
FROM readings
WHERE value IS NOT NULL AND (contains(element, 'TMIN') OR contains(element, 'TMAX'))
GROUP BY station
"""


def temperature_report(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """'<station>\\t<min>C' lines with two decimals, by station; also written as text."""
    mins = min_temperature_by_station(spark, data_dir).orderBy("station")
    report = format_report(mins, "%s\t%.2fC", [F.col("station"), F.col("min_celsius")])
    write_lines(report, "line", out_dir or work_path(spark, "temperature_report"))
    return report


TEMPERATURE_REPORT_SQL = """
SELECT station || chr(9) || printf('%.2f', min(value) * 0.1) || 'C' AS line FROM readings
WHERE contains(element, 'TMIN') AND value IS NOT NULL GROUP BY station ORDER BY station
"""


def weather_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day with both temperatures, highest, lowest and their spread in degrees
    Celsius, each from its latest report; of reports issued at the same time the largest counts."""
    reports = read_table(spark, data_dir, "reading_reports").where(F.col("value").isNotNull())

    def latest(element: str) -> Column:
        counts = F.when(F.contains("element", F.lit(element)), F.struct("reported_at", "value"))
        return tenths_to_celsius(F.max(counts)["value"])

    days = reports.groupBy("station", "observed_on").agg(
        latest("TMAX").alias("max_celsius"), latest("TMIN").alias("min_celsius"))
    return (days.where(F.col("max_celsius").isNotNull() & F.col("min_celsius").isNotNull())
            .withColumn("range_celsius", F.col("max_celsius") - F.col("min_celsius")))


WEATHER_DAILY_RANGE_SQL = """
WITH r AS (SELECT *, CASE WHEN contains(element, 'TMAX') THEN 'max' WHEN contains(element, 'TMIN') THEN 'min' END AS kind
           FROM reading_reports WHERE value IS NOT NULL),
l AS (SELECT station, observed_on, kind, value * 0.1 AS c FROM r WHERE kind IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station, observed_on, kind ORDER BY reported_at DESC, value DESC) = 1)
SELECT x.station, x.observed_on, x.c AS max_celsius, n.c AS min_celsius, x.c - n.c AS range_celsius
FROM l x JOIN l n USING (station, observed_on) WHERE x.kind = 'max' AND n.kind = 'min'
"""
