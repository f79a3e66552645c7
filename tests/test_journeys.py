"""Frequent page paths against a count of every run of every session.  All small lists are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from clickpulse.plans import journeys
from clickpulse.plans.paths import session_page_paths


def every_run(lists: list[list[int]], percent: int = 1) -> dict[str, tuple[int, int, float]]:
    counts = Counter(run for pages in lists for run in {tuple(pages[a:b]) for a in range(len(pages)) for b in range(a + 2, len(pages) + 1)})
    return {"-".join(map(str, run)): (len(run), n, n / len(lists)) for run, n in counts.items() if n >= 2 and 100 * n >= percent * len(lists)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = journeys.frequent_page_paths(spark, folder)
    assert found.dtypes == [("path", "string"), ("length", "int"), ("sessions", "bigint"), ("share", "double")]
    rows = found.collect()
    assert rows and len({r.path for r in rows}) == len(rows)
    assert {r.path: (r.length, r.sessions, r.share) for r in rows} == every_run([r.pages for r in session_page_paths(spark, folder).collect()])


def test_long_repeated_and_lone_pages(spark):
    lists = [list(range(12)), [99, *range(12)], [5, 5, 5, 5], [5, 5, 5], [7], [1, 11], [11, 1], [1, 2, 1, 2, 1], [], [11, 1]]
    df = spark.createDataFrame(list(enumerate(lists)), "session_id int, pages array<bigint>")
    for percent in (1, 30):
        found = {r.path: (r.length, r.sessions, r.share) for r in journeys.frequent_runs(df, percent).collect()}
        assert found == every_run(lists, percent)
    assert journeys.frequent_runs(df.limit(0)).count() == 0


def test_lists_are_read_once(spark):
    lists, seen = [[1, 2, 3], [1, 2, 3], [4], []], spark.sparkContext.accumulator(0)

    def counted(row: tuple) -> tuple:
        seen.add(1)
        return row

    df = spark.createDataFrame(spark.sparkContext.parallelize([*enumerate(lists)], 2).map(counted), "session_id int, pages array<bigint>")
    found = {r.path: (r.length, r.sessions, r.share) for r in journeys.frequent_runs(df).collect()}
    assert found == every_run(lists) and seen.value == len(lists)
