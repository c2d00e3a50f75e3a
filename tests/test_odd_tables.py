"""Jobs on tables with nulls, repeated rows and repeated keys match their SQL statements."""

import pytest

from cinder.plans import heroes, people, text, weather

ADDED = [
    (heroes.hero_clustering, heroes.HERO_CLUSTERING_SQL),
    (weather.weather_daily_range, weather.WEATHER_DAILY_RANGE_SQL),
    (people.products_bought_together, people.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (text.book_key_terms, text.BOOK_KEY_TERMS_SQL),
    (text.trending_hashtags, text.TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[j.__name__ for j, _ in ADDED])
def test_whole_tables(compare, job, sql):
    assert len(compare(job, sql))
