"""Page-to-page transitions within sessions, counted without hot-session skew.

Rows of a session are ordered by ``action_time`` (as text), ties by
``page_id``; every row and the next one form a transition.  The obvious plan -
``lead(page_id)`` over a window partitioned by session - sends a whole session
to one task, so one crawler session holding a third of the data would stall the
job.  Only the *counts* of transitions are needed, which allows a plan whose
every group is bounded:

1. ``(session, time) -> sorted distinct pages``: rows sharing a time are
   ordered by page, so consecutive distinct pages form transitions, and the
   smallest and largest page are the first and last row of that instant.
   The array is bounded by the number of distinct pages.
2. Per session, instants in time order: the last page of one instant leads to
   the first page of the next, and after the last instant to none.  This window
   holds one row per distinct time of a session, bounded by the time range, not
   by the data volume.
3. Both together leave each page of an instant exactly once.  Any further row
   on that page at that instant is a self transition ``page -> page``, so a
   page has as many of those as it has rows beyond the times it was left.
   Rows are counted by page alone, which needs no shuffle by session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def transition_counts(rows: DataFrame, session: str = "session_id", time: str = "action_time",
                      page: str = "page_id") -> DataFrame:
    """``(from_page, to_page, transitions)`` over all sessions of ``rows``.

    ``rows`` holds one row per action with non-NULL ``session``, ``time`` and
    ``page``; repeated rows count as separate actions.
    """
    instants = rows.groupBy(session, time).agg(F.sort_array(F.collect_set(page)).alias("pages"))
    pairs = F.transform(F.slice("pages", 1, F.size("pages") - 1),
                        lambda x, i: F.struct(x.alias("from_page"), F.element_at("pages", i + 2).alias("next")))
    within = instants.select(F.explode(pairs).alias("p")).select("p.from_page", "p.next")

    w = Window.partitionBy(session).orderBy(time)
    across = (instants
              .select(session, time, F.element_at("pages", 1).alias("first"), F.element_at("pages", -1).alias("last"))
              .select(F.col("last").alias("from_page"), F.lead("first").over(w).alias("next")))

    # A session's last page is left without a move: it adds to ``left`` only.
    moves = (within.unionByName(across).groupBy("from_page", F.coalesce("next", "from_page").alias("to_page"))
             .agg(F.count("next").alias("n"), F.count(F.lit(1)).alias("left")))
    left = F.struct("from_page", F.col("from_page").alias("to_page"), (-F.col("left")).alias("n"))
    signed = moves.select(F.explode(F.array(F.struct("from_page", "to_page", "n"), left)).alias("m")).select("m.*")
    visits = rows.groupBy(F.col(page).alias("from_page")).agg(F.count(F.lit(1)).alias("n"))

    return (signed.unionByName(visits.select("from_page", F.col("from_page").alias("to_page"), "n"))
            .groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"))
            .where(F.col("transitions") > 0))


def transitions_by_window(rows: DataFrame, session: str = "session_id", time: str = "action_time",
                          page: str = "page_id") -> DataFrame:
    """The direct ``lead`` formulation, one row per transition with its session.

    Used where individual transitions are needed; groups are whole sessions.
    """
    w = Window.partitionBy(session).orderBy(time, page)
    return (rows.select(session, time, page, F.lead(page).over(w).alias("to_page"))
            .where(F.col("to_page").isNotNull())
            .select(session, F.col(page).alias("from_page"), "to_page"))
