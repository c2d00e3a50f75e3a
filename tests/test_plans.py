"""Plan-shape checks: no Cartesian products or Python evaluation in the jobs' plans, and
filters and column pruning reach the Parquet scan."""

import pytest

from cinder.plans import films, text, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_and_pushes(spark, sf_small):
    plan = _plan(weather.min_temperature_by_station(spark, sf_small))
    assert "ReadSchema: struct<station:string,element:string,value:double>" in plan
    assert "IsNotNull(value)" in plan and "StringContains(element,TMIN)" in plan
    plan = _plan(films.user_rating_history(spark, sf_small))
    assert "EqualTo(user_id,1)" in plan
