"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from clickpulse.plans import actions, paths, profiles, words
from tests.oracle import norm


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [actions.hot_categories, paths.page_slices, words.arrival_order_zip,
                                 paths.page_conversion, profiles.profile_int_avg_age,
                                 actions.top_sessions_per_category])
def test_same_rows_at_1_2_and_7_partitions(spark, odd, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(job(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
