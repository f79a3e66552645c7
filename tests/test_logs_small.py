"""Ad, access, feed, profile and video jobs on small built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickpulse.plans import access, profiles, propensity, videos, words
from clickpulse.sources.text import scan_text
from tests.helpers import write_tables
from tests.oracle import duck


def test_scan_text_line_ends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w", newline="") as f:
        f.write("x\n\n\ry\r\nz\r\r\n\n")
    assert [r.value for r in scan_text(spark, path).collect()] == ["x", "", "\ry", "z\r", ""]


def test_hourly_traffic_strict_times(spark, scratch_dir):
    values = ["10/01/2021:10:00:01", "10/01/2021:10:59:59", "10/01/2021:10:00:01 +0000", "1/01/2021:10:00:00",
              "32/01/2021:10:00:00", "", None, "10/01/2021 23:00:00", "29/02/2024:23:00:00"]
    rows = [(i, v) for i, v in enumerate(values)] + [(0, values[0])]
    folder = write_tables(spark, scratch_dir, access_lines=rows)
    got = sorted(tuple(r) for r in access.hourly_traffic(spark, folder).collect())
    assert got == [("10", 2), ("23", 1)]


def test_word_count_separators(spark, scratch_dir):
    # Made-up feed lines with empty words, trailing commas and case variants.
    lines = ["hello,Scala", "hello,,spark", "Hello,", ",,,", "", "hello,spark,"]
    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, i), line) for i, line in enumerate(lines)]
    rows.append(rows[0])
    folder = write_tables(spark, scratch_dir, word_lines=rows)
    got = dict(tuple(r) for r in words.word_count(spark, folder).collect())
    assert got == {"hello": 3, "Scala": 1, "": 2, "spark": 2, "Hello": 1}
    space = spark.createDataFrame([("a  b",), ("a b ",)], "line string")
    assert dict(tuple(r) for r in words.count_words(space, " ").collect()) == {"a": 2, "": 1, "b": 2}


def test_arrival_order_zip_is_a_permutation(spark, sf001):
    rows = words.arrival_order_zip(spark, sf001).collect()
    n = len(rows)
    assert sorted(r.pos for r in rows) == list(range(n))
    assert sorted(r.line_id for r in rows) == sorted(r.arrival_line_id for r in rows)


def test_profile_parsing(spark, scratch_dir):
    # Made-up profile lines: quoted and decimal numbers, missing keys, bad JSON, odd tags.
    lines = ['{"user_id": 1, "name": "Ann", "age": 30, "tags": ["a", "b", "a"]}',
             '{"age": "40", "user_id": 2, "name": 5, "tags": "solo", "city_id": 7}',
             '{"user_id": 3, "age": -4, "tags": []}',
             '{"user_id": 4.0, "name": "x"}',
             '{"user_id": "5"}',
             '{"user_id": 6, "age": 1.5, "tags": ["a", 1]}',
             '{"user_id": 7, "name": "Zoë"',
             '[1, 2]',
             '{"user_id": 8, "tags": ["a", null], "city_id": -2}']
    folder = write_tables(spark, scratch_dir, profile_json=list(enumerate(lines)))
    good = {r.line_no: tuple(r)[1:] for r in profiles.profiles_load(spark, folder).collect()}
    assert good == {0: (1, "Ann", 30, None, ["a", "b", "a"]), 1: (2, None, None, 7, ["solo"]),
                    2: (3, None, -4, None, []), 5: (6, None, None, None, None), 8: (8, None, None, -2, None)}
    bad = sorted(r.line_no for r in profiles.profiles_quarantine(spark, folder).collect())
    assert bad == [3, 4, 6, 7]
    flat = [(r.line_no, r.tag) for r in profiles.profile_tags_flat(spark, folder).collect()]
    assert sorted(flat) == [(0, "a"), (0, "a"), (0, "b"), (1, "solo")]
    assert profiles.profile_int_avg_age(spark, folder).first().avg_age == 13
    labels = dict(tuple(r) for r in profiles.profile_name_prefixed(spark, folder).collect())
    assert labels[0] == "nameAnn" and labels[1] is None


def test_int_avg_is_callable_in_sql(spark):
    profiles.register_sql_functions(spark)
    df = spark.createDataFrame([("a", -3), ("a", -4), ("b", 7), ("b", None)], "k string, v bigint")
    df.createOrReplaceTempView("vals")
    got = dict(tuple(r) for r in spark.sql("SELECT k, int_avg(v, 1) FROM vals WHERE v IS NOT NULL GROUP BY k")
               .collect())
    assert got == {"a": -3, "b": 7}


def test_video_decoding(spark, scratch_dir):
    t = dt.datetime(2024, 3, 1, 0, 0, 1)
    good = "2024-03-01 05:14:25\td\t7777\tv\t4g\t18\t1800\thome\t63\textra"
    rows = [("video_views", 0, 0, None, good, t), ("video_views", 0, 0, None, good, t),
            ("video_views", 0, 1, None, "2024-03-01 05-14-25\td\t1\tv\t4g\t18\t1800\thome\t63", t),
            ("video_views", 0, 2, None, "2024-03-01 05:14:25\td\t\tv\t4g\t18\t1800\thome\t63", t),
            ("video_views", 1, 0, None, "2024-03-01 05:14:25\td\t8\tv\t4g\t18", t),
            ("video_views", 1, 1, None, "2024-03-01 23:59:59\td\t8\tv\twifi\t18\t12a\tpush\t9", t)]
    folder = write_tables(spark, scratch_dir, video_topic=rows,
                          known_users=[("7777", None), ("9", None)])
    v = {(r.kafka_partition, r.kafka_offset): r for r in videos.video_log_load(spark, folder).collect()}
    assert sorted(v) == [(0, 0), (1, 1)]
    assert (v[0, 0].date_id, v[0, 0].user_id, v[0, 0].video_id, v[0, 0].seconds) == ("20240301", "7777", "63", 1800)
    assert v[1, 1].seconds is None
    flagged = sorted(tuple(r) for r in videos.video_views_flagged(spark, folder).collect())
    assert flagged == [(0, 0, "7777", True), (0, 1, "1", False), (1, 0, "8", False), (1, 1, "8", False)]
    assert sorted(r.user_id for r in videos.known_active_users(spark, folder).collect()) == ["7777"]
    assert videos.network_counter(spark, folder).first().counts == {"4g": 1, "wifi": 1}


def test_resume_from_offsets_rules(spark, scratch_dir):
    t = dt.datetime(2024, 3, 1)
    topic = [("v", p, o, None, f"2024-03-01 00:00:00\td\tu{o}", t) for p in range(5) for o in range(5)]
    offsets = [("pvuv-stream", "v^0", "3"), ("pvuv-stream", "v^1", "[B@5f1c2a"), ("pvuv-stream", "v^2", "99"),
               ("other", "v^3", "4"), ("pvuv-stream", "v^4", "123456789012345678901234567890")]
    folder = write_tables(spark, scratch_dir, video_topic=topic, consumer_offsets=offsets)
    got = sorted((r.kafka_partition, r.kafka_offset) for r in videos.resume_from_offsets(spark, folder).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)] + [(3, o) for o in range(5)]
    assert [r.topic_partition for r in videos.unreadable_offsets(spark, folder).collect()] == ["v^1"]


def test_approx_daily_uv_within_five_percent(spark, sf001):
    est = {r.date_id: r.users_est for r in videos.approx_daily_uv(spark, sf001).collect()}
    _, exact = duck(sf001, """
        WITH p AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) string_split(record_value, chr(9)) AS f
                   FROM video_topic)
        SELECT strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y%m%d'), count(DISTINCT f[3]) FROM p
        WHERE len(f) >= 9 AND f[3] <> '' AND f[9] <> ''
          AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
        GROUP BY 1""")
    exact = dict(exact)
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_pay_propensity_beats_chance_on_held_out_sessions(spark, sf001):
    scored = propensity.session_pay_propensity(spark, sf001)
    rows = scored.collect()
    assert len(rows) == scored.select("session_id").distinct().count()
    assert all(0.0 <= r.p_pay <= 1.0 for r in rows)
    held = [r for r in rows if not r.is_train]
    base = max(sum(r.paid for r in held), len(held) - sum(r.paid for r in held)) / len(held)
    accuracy = sum((r.p_pay >= 0.5) == bool(r.paid) for r in held) / len(held)
    assert accuracy >= base
