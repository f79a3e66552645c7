"""Known users, weekly and monthly users, and the fate of raw rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from clickpulse.plans import actions, audience, videos
from clickpulse.sources.schemas import KNOWN_USERS, VIDEO_TOPIC
from clickpulse.streaming import viewing
from tests.plain import strict_time, table_rows, valid_views


def naive(time: dt.datetime | None) -> dt.datetime | None:
    return time and time.replace(tzinfo=None)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_new_users_join_the_known_ones(spark, request, tables):
    folder = request.getfixturevalue(tables)
    known, seen = {r["user_id"]: naive(r["first_seen"]) for r in table_rows(folder, "known_users")}, defaultdict(list)
    for r in table_rows(folder, "video_topic"):
        fields = (r["record_value"] or "").split("\t")
        if len(fields) > 2 and fields[2]:
            seen[fields[2]] += [t] if (t := strict_time(fields[0])) else []
    found = audience.known_users_refresh(spark, folder).collect()
    assert len({r.user_id for r in found}) == len(found) > len(known)
    assert {r.user_id: naive(r.first_seen) for r in found} == {u: min(times, default=None) for u, times in seen.items()} | known


def test_a_second_refresh_adds_nobody_and_leaves_the_table_where_it_lies(spark):
    record = "2024-03-0{}{}\td\t{}\t1\t4g\t1\t5\tc\tv"
    topic = spark.createDataFrame([("views", 0, i, None, record.format(day, " 10:00:00" if i else "", user), dt.datetime(2024, 3, 9))
                                   for i, (day, user) in enumerate([(1, "n"), (3, "n"), (2, "n"), (2, " a"), (1, "a"), (1, "")])], VIDEO_TOPIC)
    names = [f"known_{os.urandom(6).hex()}" for _ in range(3)]
    audience.save_known_users(spark.createDataFrame([("a", None), ("z", dt.datetime(2023, 1, 1))], KNOWN_USERS), names[0])
    for old, new in zip(names, names[1:]):
        audience.refresh_known_users(spark, topic, old, new)
    once, twice = (sorted(map(tuple, spark.table(n).selectExpr("user_id", "string(first_seen)").collect())) for n in names[1:])
    assert once == twice == [(" a", "2024-03-02 10:00:00"), ("a", None), ("n", "2024-03-02 10:00:00"), ("z", "2023-01-01 00:00:00")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = audience.with_new_users(spark.table(names[1]), audience.users_seen(topic))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the topic's users are shuffled, when their records are combined.
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_users_of_weeks_and_months_are_close(spark, request, tables):
    folder, users = request.getfixturevalue(tables), defaultdict(set)
    for v in valid_views(table_rows(folder, "video_topic")):
        day = v["time"].date()
        users["week", day - dt.timedelta(days=day.weekday())].add(v["user"])
        users["month", day.replace(day=1)].add(v["user"])
    found = {(r.period, r.start_date): r.users_est for r in viewing.uv_rollup(spark, folder).collect()}
    assert found.keys() == users.keys()
    assert all(abs(found[p] - len(u)) <= 0.02 * len(u) for p, u in users.items())


def test_records_from_any_start(spark):
    offsets = {0: [0, 1, 2, 5, 9, 10, 11, 40], 1: [3]}
    records = spark.createDataFrame([("t", p, o) for p, found in offsets.items() for o in found], "topic string, kafka_partition int, kafka_offset long")
    starts = spark.createDataFrame([("t", p, o) for p in offsets for o in range(45)], "topic string, kafka_partition int, start_offset long")
    found = {(r.kafka_partition, r.start_offset): r.remaining for r in videos.records_from(records, starts, block=4).collect()}
    assert found == {(p, o): sum(x >= o for x in offsets[p]) for p in offsets for o in range(45)}
