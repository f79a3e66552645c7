"""Rows that must not stop a job, vanish, or change what the others give.  All rows are made up for the tests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.text import split_fields
from clickpulse.operators.positions import zip_by_position
from clickpulse.plans import actions, paths, profiles, propensity
from clickpulse.sources.schemas import  VISIT_ACTIONS
from clickpulse.sources.tables import read_table
from tests.helpers import write_tables


def _action(session: str, second: int, page: int | None = 1, click: str = "-1", order: str = "null", pay: str = "null",
            day: str = "2024-03-01") -> tuple:
    return (day, 1, session, page, f"{day} 00:00:{second:02d}", "null", click, click, order, order, pay, pay, 1)


def test_profile_lines_hold_one_object(spark, scratch_dir):
    lines = ['{"user_id": 1} junk', '{"user_id": 2} {"user_id": 3}', '{"user_id": 4}, {}', '{"user_id": 5}] x', ' {"user_id": 6} ']
    folder = write_tables(spark, scratch_dir, profile_json=list(enumerate(lines)))
    assert [r.user_id for r in profiles.profiles_load(spark, folder).collect()] == [6]
    assert profiles.profiles_quarantine(spark, folder).count() == 4


def test_mean_age_without_valid_profiles_is_one_null(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, profile_json=[(0, "no profile")])
    assert [r.avg_age for r in profiles.profile_int_avg_age(spark, folder).collect()] == [None]


def test_a_clean_reload_replaces_old_rejects(spark, scratch_dir):
    target, rejects = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "rejects")
    for page, bad in ((None, 1), (5, 0)):
        folder = write_tables(spark, scratch_dir, visit_actions=[_action("s", 1, page)])
        actions.load_actions_table(spark, folder, target, rejects)
        assert spark.read.parquet(rejects).where("reason is not null").count() == bad


def test_a_missing_column_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "visit_actions.parquet")
    spark.createDataFrame([_action("s", 1)], VISIT_ACTIONS).withColumnRenamed("click_category_id", "category").write.parquet(path)
    with pytest.raises(ValueError, match="click_category_id"):
        read_table(spark, scratch_dir, "visit_actions")


def test_long_runs_of_separators_are_quick(spark):
    line = "," * 40_000 + "end" + "," * 40_000
    df = spark.createDataFrame([(line,)], "line string")
    df.select(F.size(split_fields("line", ","))).first()
    began = time.monotonic()
    assert df.select(F.size(split_fields("line", ","))).first()[0] == 40_001
    assert time.monotonic() - began < 1


def test_zip_refuses_sides_of_unequal_length(spark):
    with pytest.raises(Exception, match="different numbers of rows"):
        zip_by_position(spark.range(3).toDF("pos"), spark.range(2).toDF("pos")).collect()


def test_page_rank_reports_unfinished_ranks(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, visit_actions=[_action("s", i, p) for i, p in enumerate((1, 2, 3, 1, 3))])
    with pytest.raises(RuntimeError, match="still change"):
        paths.page_rank(spark, folder, max_iter=2)


def test_payment_rows_leave_the_model_inputs_alone(spark):
    rows = [_action("s", 1, 1, click="4"), _action("s", 5, 2, order="7")]
    more = [_action("s", 50, 9, pay="7"), _action("s", 59, 8, pay="4")]
    before, after = (propensity.session_features(spark.createDataFrame(r, VISIT_ACTIONS)).first().asDict() for r in (rows, rows + more))
    assert (before.pop("label"), after.pop("label")) == (0.0, 1.0)
    assert before == after
