"""Site analyses on small built logs with hand-derived answers."""

from __future__ import annotations

import numpy as np
import pytest

from clickpulse.operators.transitions import transition_counts, transitions_by_window
from clickpulse.plans import actions, paths
from tests.helpers import action_row, write_tables

# Made-up action log lines covering out-of-order rows, a click hiding order and
# pay ids, repeated ids, a trailing comma, an off-path page and a one-row session.
SAMPLE = [
    "2024-01-01_u1_s1_2_2024-01-01 10:00:02_null_A_x_null_x_null",
    "2024-01-01_u1_s1_1_2024-01-01 10:00:01_null_A_x_B_x_B",
    "2024-01-01_u1_s1_9_2024-01-01 10:00:03_null_-1_x_A,B,B_x_A",
    "2024-01-01_u1_s1_3_2024-01-01 10:00:04_null_-1_x_null_x_A,C,",
    "2024-01-01_u2_s2_1_2024-01-01 11:00:01_null_B_x_null_x_null",
    "2024-01-01_u2_s2_2_2024-01-01 11:00:02_null_-1_x_null_x_null",
    "2024-01-01_u2_s2_3_2024-01-01 11:00:03_null_-1_x_null_x_null",
    "2024-01-01_u3_s3_1_2024-01-01 12:00:01_null_B_x_null_x_null",
]


@pytest.fixture()
def sample_folder(spark, scratch_dir):
    rows = [action_row(line) for line in SAMPLE]
    rows.append(rows[0])  # an exact repeat counts once
    return write_tables(spark, scratch_dir, visit_actions=rows)


def test_hot_categories_sample(spark, sample_folder):
    got = [tuple(r) for r in actions.hot_categories(spark, sample_folder).collect()]
    assert got == [("B", 2, 2, 0), ("A", 2, 1, 1), ("C", 0, 0, 1)]


def test_top_sessions_sample(spark, sample_folder):
    got = sorted((r.category_id, r.session_id, r.clicks) for r in
                 actions.top_sessions_per_category(spark, sample_folder).collect())
    assert got == [("A", "s1", 2), ("B", "s2", 1), ("B", "s3", 1)]


def test_page_conversion_sample(spark, sample_folder):
    got = sorted((r.from_page, r.to_page, r.transitions, r.visits) for r in
                 paths.page_conversion(spark, sample_folder).collect())
    assert got == [(1, 2, 2, 3), (2, 3, 1, 2)]


def test_action_lines_parse_like_the_table(spark):
    lines = spark.createDataFrame([(s,) for s in SAMPLE], "value string")
    parsed = actions.parse_action_lines(lines)
    got = [tuple(r) for r in actions.rank_hot_categories(parsed).collect()]
    assert got == [("B", 2, 2, 0), ("A", 2, 1, 1), ("C", 0, 0, 1)]


def test_transition_counts_equal_the_window_form(spark):
    # Ties in time, repeated rows and pages at one instant exercise every branch.
    rows = [("s1", "t1", 3), ("s1", "t1", 1), ("s1", "t1", 3), ("s1", "t2", 2), ("s1", "t0", 5),
            ("s2", "t1", 4), ("s3", "t1", 1), ("s3", "t1", 1), ("s3", "t2", 1), ("s3", "t3", 7),
            ("s3", "t3", 2), ("s3", "t4", 2)]
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id bigint")
    fast = {(r.from_page, r.to_page): r.transitions for r in transition_counts(df).collect()}
    slow = transitions_by_window(df).groupBy("from_page", "to_page").count()
    assert fast == {(r.from_page, r.to_page): r["count"] for r in slow.collect()}


def test_transition_counts_without_a_next_page_or_a_session_id(spark):
    rows = [("s1", "t1", 1), (None, "t1", 2), (None, "t1", 2), (None, "t2", 3), ("s2", "", 4), ("s2", "", 4), ("s2", "", 4)]
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id bigint")
    assert sorted(map(tuple, transition_counts(df).collect())) == [(2, 2, 1), (2, 3, 1), (4, 4, 2)]
    assert transition_counts(df.limit(1)).count() == transition_counts(df.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_transition_counts_on_real_log(spark, request, tables):
    rows = paths.path_rows(spark, request.getfixturevalue(tables))
    fast = {(r.from_page, r.to_page): r.transitions for r in transition_counts(rows).collect()}
    slow = transitions_by_window(rows).groupBy("from_page", "to_page").count()
    assert fast == {(r.from_page, r.to_page): r["count"] for r in slow.collect()}


def _brute_page_rank(edges: dict[tuple[int, int], int], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.max(np.abs(new - r) / r) < 1e-14:
            r = new
            break
        r = new
    return {p: r[idx[p]] for p in nodes}


def test_page_rank_small_graph_with_dangling_page(spark, scratch_dir):
    # Made-up sessions: 1->2->3, 1->3, 3->1 and a page 4 reached but never left.
    lines = ["d_u1_a_1_t1", "d_u1_a_2_t2", "d_u1_a_3_t3", "d_u1_a_1_t4", "d_u1_a_3_t5",
             "d_u2_b_3_t1", "d_u2_b_4_t2", "d_u2_b_x_t3", "d_u3_c_2_t1", "d_u3_c_2_t1"]
    rows = [action_row(line) for line in lines]
    folder = write_tables(spark, scratch_dir, visit_actions=rows)
    got = {r.page_id: r.rank for r in paths.page_rank(spark, folder).collect()}
    want = _brute_page_rank({(1, 2): 1, (2, 3): 1, (3, 1): 1, (1, 3): 1, (3, 4): 1})
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    for p in want:
        assert got[p] == pytest.approx(want[p], rel=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_rank_real_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = transitions_by_window(paths.path_rows(spark, folder)).groupBy("from_page", "to_page").count().collect()
    want = _brute_page_rank({(r.from_page, r.to_page): r["count"] for r in t})
    got = {r.page_id: r.rank for r in paths.page_rank(spark, folder).collect()}
    assert got.keys() == want.keys()
    for p in want:
        assert got[p] == pytest.approx(want[p], rel=1e-9)


def test_approx_session_duration_quantiles_rank_error(spark, sf001):
    durations = sorted(r.duration_s for r in actions.session_stats(spark, sf001).collect()
                       if r.duration_s is not None)
    n = len(durations)
    got = actions.approx_session_duration_quantiles(spark, sf001).first()
    for q, v in zip((0.5, 0.9, 0.99), got):
        target = int(np.ceil(q * n))
        ranks = [i + 1 for i, x in enumerate(durations) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_search_keywords_fold_case_width_and_space(spark, scratch_dir):
    base = "2024-01-01_u1_s{}_1_2024-01-01 10:00:0{}_{}_A_x_null_x_null"
    # Made-up keywords: case, full-width letters, ideographic and doubled spaces, accents.
    words = ["Red  Shoe", "red shoe", "ＲＥＤ　shoe", " red shoe ", "réd shoe", "null", "   "]
    rows = [action_row(base.format(i, i, w)) for i, w in enumerate(words)]
    folder = write_tables(spark, scratch_dir, visit_actions=rows)
    got = [(r.keyword, r.searches, r["rank"]) for r in actions.search_keyword_top(spark, folder).collect()]
    assert got == [("red shoe", 4, 1), ("réd shoe", 1, 2)]


def test_category_action_map_leaves_out_zero_kinds(spark, sample_folder):
    got = {r.category_id: r.actions for r in actions.category_action_map(spark, sample_folder).collect()}
    assert got == {"A": {"click": 2, "order": 1, "pay": 1}, "B": {"click": 2, "order": 2}, "C": {"pay": 1}}


def test_actions_load_quarantines_untypable_rows(spark, scratch_dir):
    good = "2024-01-02_u1_s1_1_2024-01-01 10:00:01_null_-1_-1_4,5,_9,9_null_null"
    rows = [action_row(good), action_row(good),
            action_row("2024-01-01_u1_s1_x_2024-01-01 10:00:01_kw_A_7_null_null_null_null"),
            action_row("2024-01-01_u1_s1_2_2024/01/01 10:00:01_kw_A_7_null_null_null_null"),
            action_row("2024-01-01_u1_s1_2_2024-01-01 9:00:01_kw_A_7_null_null_null_null")]
    rows.append(rows[2][:4] + (None,) + rows[2][5:])
    folder = write_tables(spark, scratch_dir, visit_actions=rows)
    typed, bad = actions.type_actions(actions.read_actions(spark, folder))
    t = typed.collect()
    assert len(t) == 1 and t[0].order_category_ids == ["4", "5"] and t[0].click_category_id is None
    assert sorted(r.reason for r in bad.collect()) == [
        "action_time not yyyy-MM-dd HH:mm:ss", "action_time not yyyy-MM-dd HH:mm:ss",
        "page_id missing", "page_id missing"]


def _brute_depth(pages_in_order: list[int], path=(1, 2, 3, 4, 5, 6, 7)) -> int:
    depth = 0
    for p in pages_in_order:
        if depth < len(path) and p == path[depth]:
            depth += 1
    return depth


def test_session_funnel_depth_small(spark, scratch_dir):
    # Made-up sessions: in order with detours, out of order, ties in time, repeats, no page 1.
    lines = ["d_u1_a_1_t1", "d_u1_a_9_t2", "d_u1_a_2_t3", "d_u1_a_3_t3", "d_u1_a_5_t4", "d_u1_a_4_t5",
             "d_u2_b_2_t1", "d_u2_b_1_t2", "d_u2_b_2_t2",
             "d_u3_c_2_t1", "d_u3_c_3_t2",
             "d_u4_d_1_t1", "d_u4_d_1_t1", "d_u4_d_x_t2"]
    folder = write_tables(spark, scratch_dir, visit_actions=[action_row(line) for line in lines])
    got = {r.session_id: r.depth for r in paths.session_funnel_depth(spark, folder).collect()}
    assert got == {"a": 4, "b": 2, "c": 0, "d": 1}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_session_funnel_depth_real_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r.session_id: r.depth for r in paths.session_funnel_depth(spark, folder).collect()}
    sequences = {r.session_id: r.pages for r in paths.session_page_paths(spark, folder).collect()}
    assert got.keys() == sequences.keys()
    assert all(got[s] == _brute_depth(seq) for s, seq in sequences.items())


def test_preview_prints_the_first_rows(spark, sample_folder, capsys):
    rows = actions.hot_categories_preview(spark, sample_folder, n=2).collect()
    printed = capsys.readouterr().out
    assert [r.category_id for r in rows] == ["B", "A"]
    assert "|category_id|" in printed and "|B " in printed and "|A " in printed and "|C " not in printed
