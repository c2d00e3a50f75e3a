from cinder.plans import people, weather


def test_friends_by_age(compare):
    compare(people.friends_by_age, people.FRIENDS_BY_AGE_SQL, ordered=True)


def test_teens(compare):
    compare(people.teens_sql, people.TEENS_SQL_SQL)


def test_people_by_age(compare):
    compare(people.people_by_age, people.PEOPLE_BY_AGE_SQL, ordered=True)


def test_total_spent(compare):
    got = compare(people.total_spent_by_customer, people.TOTAL_SPENT_BY_CUSTOMER_SQL,
                  ordered=True)
    assert len(got) > 0


def test_spend_report(compare):
    got = compare(people.spend_report, people.SPEND_REPORT_SQL, ordered=True)
    assert got["pos"].tolist() == list(range(1, len(got) + 1))
    assert got["line"].str.match(r"^Customer \d+\t-?\d+\.\d\d\$$").all()


def test_station_extremes(compare):
    compare(weather.min_temperature_by_station, weather.MIN_TEMPERATURE_BY_STATION_SQL)
    compare(weather.max_temperature_by_station, weather.MAX_TEMPERATURE_BY_STATION_SQL)
    compare(weather.station_temperature_range, weather.STATION_TEMPERATURE_RANGE_SQL)


def test_temperature_report(compare):
    got = compare(weather.temperature_report, weather.TEMPERATURE_REPORT_SQL, ordered=True)
    assert got["line"].str.match(r"^.+\t-?\d+\.\d\dC$").all()


def test_small_weather_case(spark):
    rows = [("A", None, "TMIN", -50.0, None), ("A", None, "XTMIN", -80.0, None),
            ("A", None, "TMAX", 120.0, None), ("B", None, "PRCP", 3.0, None),
            ("C", None, "tmin", -10.0, None), ("C", None, " TMIN", None, None)]
    from cinder.sources.tables import READINGS
    df = spark.createDataFrame(rows, READINGS)
    mins = {r.station: r.min_celsius for r in
            weather.station_extreme(df, "TMIN", "min", "min_celsius").collect()}
    maxs = {r.station: r.max_celsius for r in
            weather.station_extreme(df, "TMAX", "max", "max_celsius").collect()}
    assert mins == {"A": -8.0} and maxs == {"A": 12.0}
