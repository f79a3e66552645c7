"""What searches on the shop site lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.plans.actions import NO_CLICK, NO_LIST, normalized_keyword, site_actions


def answered(rows: DataFrame, group: str, time: str, asks: Column, answers: Column) -> DataFrame:
    """``(group, time)`` of the asking rows that an answering row follows before any further asking one.

    An answer comes at a later time; another question at the answer's own time doesn't
    come before it.  Rows are first reduced to one for each time within a group, so what is
    put in order is bounded by the group's span of time, however many rows it has.
    """
    times = (rows.select(group, time, asks.alias("_asks"), answers.alias("_answers")).where("_asks or _answers")
             .groupBy(group, time).agg(F.max("_asks").alias("_asks"), F.max("_answers").alias("_answers")))
    later = Window.partitionBy(group).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = times.withColumns({"_question": F.min(F.when(F.col("_asks"), F.col(time))).over(later),
                                   "_answer": F.min(F.when(F.col("_answers"), F.col(time))).over(later)})
    return following.where("_asks and _answer is not null and (_question is null or _question >= _answer)").select(group, time)


def search_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """For every normalized keyword, its searches and how many led to a click before the session's next search."""
    searches, clicks = F.col("search_keyword") != NO_LIST, F.col("click_category_id") != NO_CLICK
    actions = site_actions(spark, folder).where("action_time is not null").where(searches | clicks)
    hits = answered(actions, "session_id", "action_time", searches, clicks).withColumn("_hit", F.lit(1))
    counts = (actions.where(searches).groupBy("session_id", "action_time", "search_keyword").agg(F.count("*").alias("n"))
              .join(hits, ["session_id", "action_time"], "left")
              .groupBy("search_keyword").agg(F.sum("n").alias("searches"), F.sum(F.col("n") * F.coalesce("_hit", F.lit(0))).alias("clicked")))
    # Each distinct text is normalized once.
    return (counts.select(normalized_keyword("search_keyword").alias("keyword"), "searches", "clicked").where("keyword <> ''")
            .groupBy("keyword").agg(F.sum("searches").alias("searches"), F.sum("clicked").alias("clicked"))
            .withColumn("rate", F.col("clicked") / F.col("searches")))
