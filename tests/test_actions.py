"""Site action analyses against DuckDB and hand-derived cases."""

from __future__ import annotations


from clickpulse.plans import actions
from tests.oracle import assert_same, duck, oracle_sql


def test_hot_categories_matches_sql(spark, sf001):
    assert_same(actions.hot_categories(spark, sf001), duck(sf001, oracle_sql("hot_categories")), ordered=True)


def test_hot_categories_odd_rows(spark, odd):
    assert_same(actions.hot_categories(spark, odd), duck(odd, oracle_sql("hot_categories")), ordered=True)
