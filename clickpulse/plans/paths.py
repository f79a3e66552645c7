"""Page paths within sessions: conversion, next pages, PageRank, path lists, slices.

Within a session, rows are ordered by ``action_time`` compared as text, ties
by ``page_id``; each row and the next one form a transition.  Rows without a
page or a time are left out before pairing, and pairs are formed before any
page filter, so 2, 9, 3 holds no 2 -> 3 transition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.numeric import shortest_double_text
from clickpulse.operators.layout import checkpoint_table
from clickpulse.operators.positions import even_slices, number_rows
from clickpulse.operators.transitions import transition_counts
from clickpulse.plans.actions import read_actions, site_actions
from clickpulse.session import work_root

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def path_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action rows that have a page and a time: ``(session_id, action_time, page_id)``."""
    return (site_actions(spark, folder)
            .where(F.col("page_id").isNotNull() & F.col("action_time").isNotNull())
            .select("session_id", "action_time", "page_id"))


def path_steps(path: Sequence[int]) -> list[tuple[int, int]]:
    """Consecutive steps of a page path: ``[1, 2, 3]`` -> ``[(1, 2), (2, 3)]``."""
    return list(zip(path[:-1], path[1:]))


def is_path_step(path: Sequence[int]) -> Column:
    """True for transitions that are a step of ``path``."""
    cond = F.lit(False)
    for a, b in path_steps(path):
        cond = cond | ((F.col("from_page") == F.lit(a).cast("bigint")) & (F.col("to_page") == F.lit(b).cast("bigint")))
    return cond


def conversion_rates(rows: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """``(from_page, to_page, transitions, visits, rate)`` for the steps of ``path``.

    ``visits`` counts every row on the source page, including a session's last
    row.  Both sides are small aggregates by the time they meet.
    """
    steps = transition_counts(rows).where(is_path_step(path))
    sources = sorted({a for a, _ in path_steps(path)})
    visits = (rows.where(F.col("page_id").isin(sources)).groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("visits"))
              .withColumnRenamed("page_id", "from_page"))
    return (steps.join(visits, "from_page")
            .select("from_page", "to_page", "transitions", "visits",
                    (F.col("transitions") / F.col("visits")).alias("rate")))


def page_conversion(spark: SparkSession, folder: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Single-step conversion rate along ``path`` (default pages 1..7)."""
    return conversion_rates(path_rows(spark, folder), path)


def page_conversion_text(spark: SparkSession, folder: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Conversion rates as report lines ``from-to=rate`` (shortest exact decimal rate)."""
    rates = page_conversion(spark, folder, path)
    return rates.select(F.concat(F.col("from_page").cast("string"), F.lit("-"), F.col("to_page").cast("string"),
                                 F.lit("="), shortest_double_text("rate")).alias("line"))


def next_page_top(spark: SparkSession, folder: str) -> DataFrame:
    """For each page, its most frequent next page (ties: smaller page) and that share of exits."""
    t = transition_counts(path_rows(spark, folder))
    best = (t.groupBy("from_page")
            .agg(F.max(F.struct(F.col("transitions"), (-F.col("to_page")).alias("neg_to"))).alias("best"),
                 F.sum("transitions").alias("total")))
    return best.select("from_page", (-F.col("best.neg_to")).alias("to_page"),
                       F.col("best.transitions").alias("transitions"),
                       (F.col("best.transitions") / F.col("total")).alias("share"))


def session_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered page list of each session (repeats kept) and its length.

    The output holds every session's whole path, so one row is as large as
    its session; the sort inside the aggregate spills like any other.
    """
    rows = path_rows(spark, folder)
    ordered = (rows.groupBy("session_id")
               .agg(F.sort_array(F.collect_list(F.struct("action_time", "page_id"))).alias("_steps")))
    return ordered.select("session_id", F.transform("_steps", lambda s: s.getField("page_id")).alias("pages"),
                          F.size("_steps").cast("bigint").alias("n"))


def session_path_summary(spark: SparkSession, folder: str, goal_page: int = DEFAULT_PATH[-1]) -> DataFrame:
    """Per session: entry and exit page, deepest page, distinct pages, and whether ``goal_page`` was reached.

    Entry and exit are the smallest and largest ``(action_time, page_id)``, so
    the plan is a plain aggregate with no per-session sort.
    """
    rows = path_rows(spark, folder)
    step = F.struct("action_time", "page_id")
    agg = rows.groupBy("session_id").agg(
        F.min(step).getField("page_id").alias("first_page"),
        F.max(step).getField("page_id").alias("last_page"),
        F.max("page_id").alias("max_page"),
        F.sort_array(F.collect_set("page_id")).alias("pages"))
    return agg.withColumn("reached_7", F.array_contains("pages", F.lit(goal_page).cast("bigint")))


def session_funnel_depth(spark: SparkSession, folder: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """How far along ``path`` each session got in order: the longest prefix of the
    path whose pages occur in the session in that order (not necessarily adjacent).

    The rows on the path's pages are saved once.  One row per session then moves
    along: it keeps its depth and the position ``(action_time, page_id)`` of the
    earliest row that completes it, and each step looks for the earliest later row
    on the next page.  No session is ever gathered in one place.  Sessions with path rows but no first page get
    depth 0.
    """
    # Rows elsewhere only show that a session exists: one for each is enough.
    on_path = F.when(F.col("page_id").isin(list(path)), F.col("page_id"))
    rows = checkpoint_table(path_rows(spark, folder).select(
        "session_id", on_path.alias("page_id"), F.when(on_path.isNotNull(), F.struct("action_time", "page_id")).alias("at")).distinct())
    reached = rows.groupBy("session_id").agg(F.min(F.when(F.col("page_id") == path[0], F.col("at"))).alias("at"))
    reached = reached.withColumn("depth", F.col("at").isNotNull().cast("int"))
    for depth, page in enumerate(path[1:], start=1):
        later = rows.where(F.col("page_id") == page).select("session_id", F.col("at").alias("_at"))
        further = (F.col("depth") == depth) & (F.col("_at") > F.col("at"))
        reached = (reached.join(later, "session_id", "left").groupBy("session_id", "depth", "at")
                   .agg(F.min(F.when(further, F.col("_at"))).alias("_next"))
                   .select("session_id", F.coalesce("_next", "at").alias("at"),
                           (F.col("depth") + F.col("_next").isNotNull().cast("int")).alias("depth")))
    return reached.select("session_id", "depth")


# --------------------------------------------------------------------------- PageRank

def page_rank(spark: SparkSession, folder: str, damping: float = 0.85, tol: float = 1e-12,
              max_iter: int = 1000, steps_per_job: int = 10) -> DataFrame:
    """PageRank of pages in the graph of in-session transitions.

    The ranks are the fixed point of ``r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N)``
    with ``D`` the rank of pages without exits.  Because the teleport and the
    redistribution of ``D`` are both uniform, ``r`` equals ``x / sum(x)`` for the
    solution of the linear system ``x = (1 - d)/N + d * sum_u x(u) w(u,v)/W(u)``,
    whose iteration needs no global sum per step.  Each step is one join and
    one aggregate over the edge table and reads the previous iterate once, so
    ``steps_per_job`` steps share a job; the iterate is then saved with a
    reliable checkpoint (cutting the lineage) and the relative change of one
    further step decides whether to stop.
    """
    work_root(spark)
    edges = transition_counts(path_rows(spark, folder)).where(F.col("transitions") > 0)
    out_w = edges.groupBy("from_page").agg(F.sum("transitions").alias("_W"))
    norm = (edges.join(out_w, "from_page")
            .select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                    (F.col("transitions") / F.col("_W")).alias("p"))).checkpoint(eager=True)
    nodes = (norm.select(F.col("src").alias("page_id")).union(norm.select(F.col("dst").alias("page_id")))
             .distinct()).checkpoint(eager=True)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("page_id", F.lit(0.0).alias("rank"))
    teleport = (1 - damping) / n_nodes

    zero = nodes.select("page_id", F.lit(0.0).alias("_in"))

    def step(x: DataFrame) -> DataFrame:
        # Every page gets a zero contribution, so pages nobody links to keep
        # their teleport share without a second join.
        flow = (norm.join(x.select(F.col("page_id").alias("src"), "x"), "src")
                .select(F.col("dst").alias("page_id"), (F.col("x") * F.col("p")).alias("_in")))
        return (flow.unionByName(zero).groupBy("page_id")
                .agg((F.lit(teleport) + damping * F.sum("_in")).alias("x")))

    x = nodes.select("page_id", F.lit(1.0 / n_nodes).alias("x")).checkpoint(eager=True)
    done = 0
    while done < max_iter:
        for _ in range(min(steps_per_job, max_iter - done) - 1):
            x = step(x)
        x = step(x).checkpoint(eager=True)
        nxt = (step(x).join(x.select("page_id", F.col("x").alias("_prev")), "page_id")
               .checkpoint(eager=True))
        done += min(steps_per_job, max_iter - done) + 1
        change = nxt.agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("_prev"))).first()[0]
        x = nxt.select("page_id", "x")
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    total = x.agg(F.sum("x")).scalar()
    return x.select("page_id", (F.col("x") / total).alias("rank"))


# --------------------------------------------------------------------------- ordered slices

def _numbered_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_actions(spark, folder).where(F.col("page_id").isNotNull()).select("page_id").distinct()
    return number_rows(pages, [F.col("page_id")], total_col="n_pages")


def page_slices(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Distinct page ids ascending, numbered ``pos``, cut into ``k`` contiguous even slices."""
    return (even_slices(_numbered_pages(spark, folder), k, F.col("n_pages"))
            .select("pos", "slice", "page_id"))


def page_slice_max(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Largest page id of each non-empty slice."""
    return page_slices(spark, folder, k).groupBy("slice").agg(F.max("page_id").alias("max_page"))


def page_slice_select(spark: SparkSession, folder: str, i: int = 1, k: int = 4) -> DataFrame:
    """Rows of slice ``i`` only."""
    return page_slices(spark, folder, k).where(F.col("slice") == i).select("pos", "page_id")
