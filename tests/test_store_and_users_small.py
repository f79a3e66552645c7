"""Store changes, joins of users and site counts on small tables.  All rows are made up, and the answers worked out by hand."""

from __future__ import annotations

import pytest

from clickpulse.plans import actions, profiles
from tests.helpers import write_tables

STATE = [("user:1", "pv", "3"), ("user:1", "city", "Rome"), ("user:2", "score", "n/a"), ("user:2", "level", "1.50"), ("cfg:a", None, "old")]
CHANGES = [(7, "set", "cfg:b", None, "b", None), (2, "hset", "user:1", "pv", "7", None), (2, "hset", "user:1", "pv", "7", None),
           (0, "hset", "user:1", "pv", "5", None), (1, "hset", "user:1", "PV", "9", None), (3, "hdel", "user:1", "city", None, None),
           (4, "hdel", "user:9", "city", None, None), (5, "hincrbyfloat", "user:2", "score", None, 1.0),
           (6, "hincrbyfloat", "user:2", "level", None, 0.25), (6, "hincrbyfloat", "user:2", "level", None, 0.25),
           (8, "hincrbyfloat", "user:3", "level", None, -2.0), (9, "set", "cfg:a", None, "new", None)]
KEYS = ["cfg:a", "cfg:b", "user:1", "user:2", "user:3", "user:9"]


def changed(drop: tuple = (), **values: str) -> dict:
    """The snapshot with some fields set, as ``key__field``, and one dropped."""
    new = {(k, f): v for k, f, v in STATE if (k, f) != drop}
    return new | {(k.replace("_", ":"), f or None): v for name, v in values.items() for k, _, f in [name.partition("__")]}


def act(user: int, session: str, time: str, city: int = 1, click: str = "-1", order: str = "null", pay: str = "null") -> tuple:
    return (time[:10], user, session, 1, time, "null", click, click, order, order, pay, pay, city)


@pytest.fixture()
def site(spark, scratch_dir):
    log = [act(1, "s1", "2024-03-01 23:59:58", click="A"), act(1, "s1", "2024-03-02 00:00:03", order="A,B"),
           act(1, "s2", "2024-03-02 08:00:00", city=2, click="A"), act(2, "s3", "2024-03-02 09:00:00", click="B")]
    people = ['{"user_id": 1, "name": "Ann", "age": 30}', '{"user_id": 1, "age": "31"}', '{"user_id": 3, "name": "Cy"}']
    return write_tables(spark, scratch_dir, visit_actions=[*log, log[0]], profile_json=list(enumerate(people)))


def test_users_and_their_profiles(spark, site):
    both = [(1, 3, 0, "Ann", 30), (1, 3, 1, None, None)]
    rows = lambda job: sorted(map(tuple, job(spark, site).collect()), key=repr)
    assert rows(profiles.user_profile_join_inner) == both
    assert rows(profiles.user_profile_join_left) == [*both, (2, 1, None, None, None)]
    assert rows(profiles.user_profile_join_right) == [(0, 1, "Ann", 30, 3), (1, 1, None, None, 3), (2, 3, "Cy", None, None)]
    assert rows(profiles.user_cogroup) == [(1, ["s1", "s2"], [None, "Ann"]), (2, ["s3"], []), (3, [], ["Cy"])]


def test_sessions_over_midnight(spark, site):
    durations = {r.session_id: r.duration_s for r in actions.session_stats(spark, site).collect()}
    assert durations == {"s1": 5, "s2": 0, "s3": 0}
