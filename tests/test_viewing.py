"""Viewing sessions and user fields of the store, against plain versions, for any order of files and with restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from clickpulse.streaming import viewing
from tests.plain import table_rows, valid_views

DAY = dt.datetime(2024, 3, 1, 23, 0)


def plain_sessions(views: list[dict]) -> list[tuple]:
    out, last = [], None
    for v in sorted(views, key=lambda v: (v["user"], v["time"])):
        if last is None or v["user"] != last["user"] or v["time"] - last["time"] >= dt.timedelta(minutes=30):
            out.append([v["user"], v["time"], v["time"], 0, set(), 0])
        s, last = out[-1], v
        s[2], s[3], s[5] = v["time"], s[3] + 1, s[5] + (v["seconds"] or 0)
        s[4].add(v["video"])
    return sorted((u, a, b, n, len(videos), seconds) for u, a, b, n, videos, seconds in out)


def plain_store(state: list[dict], views: list[dict]) -> dict:
    store, users = {(r["state_key"], r["field"]): r["value"] for r in state}, {}
    for v in views:
        users.setdefault(v["user"], []).append(v)
    for user, seen in users.items():
        count, key = store.get((f"user:{user}", "pv"), "0"), f"user:{user}"
        if count.replace(".", "", 1).lstrip("+-").isdecimal():
            text = format(Decimal(count) + len(seen), "f")
            store[key, "pv"] = text.rstrip("0").rstrip(".") if "." in text else text
        store[key, "last_video"] = max(seen, key=lambda v: (v["time"], v["place"]))["video"]
    return store


def sessions(df):
    return sorted((r.user_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.views, r.videos, r.seconds) for r in df.collect())


def store(df) -> dict:
    rows = df.collect()
    found = {(r.state_key, r.field): r.value for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    views = valid_views(table_rows(folder, "video_topic"))
    found = viewing.stream_watch_sessions(spark, folder)
    assert found.columns == ["user_id", "session_start", "session_end", "views", "videos", "seconds"]
    assert sessions(found) == plain_sessions(views)
    assert store(viewing.user_state_refresh(spark, folder)) == plain_store(table_rows(folder, "kv_state"), views)


def made_up_records() -> list[tuple]:
    """Made-up views, many on both sides of midnight and exactly 30 minutes apart; some records are delivered twice."""
    chance, rows = random.Random(11), []
    for i in range(160):
        time = DAY + dt.timedelta(seconds=chance.choice([0, 1, 1799, 1800, 1801]) + 1800 * chance.randrange(40))
        seconds = chance.choice(["10", "", "7"])
        rows.append(("views", i % 2, i // 2, None, f"{time:%Y-%m-%d %H:%M:%S}\td\tu{i * i % 5}\t1\t4g\t1\t{seconds}\tc\tv{i % 7}", DAY))
    return rows + rows[::9]


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    table = viewing.total_table(scratch_dir, compact_every=2)
    latest = "named_struct('event_time', timestamp'2024-03-01', 'topic', 't', 'kafka_partition', 0, 'kafka_offset', id, 'video_id', 'v') latest"
    write = table.writer(lambda batch: batch.selectExpr("'a' user_id", "1L views", latest))
    for epoch in (0, 0, 1, 1, 2, 2):
        write(spark.range(epoch + 1), epoch)
    assert [r.views for r in table.read(spark).collect()] == [6]
    assert [r.views for r in table.read(spark, 1).collect()] == [3]
