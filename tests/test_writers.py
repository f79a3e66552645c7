"""Jobs that write tables: outputs land where asked and hold the job's rows."""

from __future__ import annotations

import os

import pytest

from clickpulse.plans import actions, videos


def _parquet_files(path: str) -> list[str]:
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_actions_typed_plus_quarantined_equal_distinct_rows(spark, odd):
    raw = actions.read_actions(spark, odd)
    good, bad = actions.type_actions(raw)
    assert good.count() + bad.count() == raw.distinct().count()


def test_rebalanced_copy_has_sixteen_even_files(spark, odd, scratch_dir):
    target = os.path.join(scratch_dir, "rebalanced")
    actions.write_rebalanced(spark, odd, target)
    files = _parquet_files(target)
    assert len(files) == 16
    sizes = [spark.read.parquet(os.path.join(target, f)).count() for f in files]
    total = actions.read_actions(spark, odd).count()
    assert sum(sizes) == total and max(sizes) - min(sizes) <= max(2, total // 100)


def test_views_append(spark, odd, scratch_dir):
    target, bad = os.path.join(scratch_dir, "views"), os.path.join(scratch_dir, "views_bad")
    videos.append_views(spark, odd, target, bad)
    videos.append_views(spark, odd, target, bad)
    assert spark.read.parquet(target).count() == 2 * videos.video_log_load(spark, odd).count()


def test_distinct_actions_by_day(spark, odd, scratch_dir):
    from pyspark.sql import functions as F
    target = os.path.join(scratch_dir, "distinct")
    actions.write_distinct_actions(spark, odd, target)
    written = spark.read.parquet(target)
    raw = actions.read_actions(spark, odd)
    assert written.count() == raw.distinct().count()
    per_day = written.groupBy("action_date").count().collect()
    assert sum(r["count"] for r in per_day) == written.count()
    assert written.where(F.col("action_date").isNull()).count() == raw.where(F.col("action_date").isNull()).count()


def test_analyses_on_the_deduplicated_log(spark, odd, scratch_dir):
    from clickpulse.plans import paths
    folder = os.path.join(scratch_dir, "clean")
    actions.write_distinct_actions(spark, odd, os.path.join(folder, "visit_actions.parquet"))
    for job in (actions.hot_categories, actions.session_stats, paths.page_conversion, actions.daily_active_users):
        assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, odd).collect()))
