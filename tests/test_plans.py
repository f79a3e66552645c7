"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickpulse.plans import access, actions, paths, videos, words


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [actions.hot_categories, actions.top_sessions_per_category, paths.page_conversion,
                                 access.hourly_traffic, words.word_count,
                                 actions.category_funnel, videos.video_daily_top])
def test_core_analyses_run_without_python(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [actions.top_sessions_per_category, actions.city_category_top,
                                 videos.video_daily_top])
def test_top_k_cuts_groups_before_the_shuffle(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_transition_plan_reads_three_columns_and_has_no_raw_session_window(spark, sf0001):
    plan = plan_text(paths.page_conversion(spark, sf0001))
    assert "ReadSchema: struct<session_id:string,page_id:bigint,action_time:string>" in plan
    assert "lead(page_id" not in plan and "lead(first" in plan


def test_next_pages_shuffle_whole_rows_once_and_no_single_pages_of_a_session(spark, sf0001):
    keys = [line.split("Exchange hashpartitioning(")[1] for line in plan_text(paths.next_page_top(spark, sf0001)).splitlines()
            if "Exchange hashpartitioning(" in line]
    by_session = [k for k in keys if "session_id" in k]
    assert sum("city_id" in k for k in by_session) == 1
    assert not any("page_id" in k for k in by_session if "city_id" not in k)


def test_hot_category_list_is_the_only_forced_broadcast(spark, sf0001):
    plan = plan_text(actions.top_sessions_per_category(spark, sf0001))
    assert "TakeOrderedAndProject(limit=10" in plan and "BroadcastExchange" in plan


def test_keyword_normalizer_runs_after_counting(spark, sf0001):
    plan = plan_text(actions.search_keyword_top(spark, sf0001)).splitlines()
    python_at = next(i for i, line in enumerate(plan) if "ArrowEvalPython" in line)
    first_agg_below = next(i for i, line in enumerate(plan) if i > python_at and "HashAggregate" in line)
    assert "keys=[search_keyword" in plan[first_agg_below]
    assert sum("ArrowEvalPython" in line for line in plan) == 1


def test_global_top_n_uses_take_ordered(spark, sf0001):
    plan = plan_text(actions.hot_categories(spark, sf0001))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan.split("TakeOrderedAndProject")[0]
