"""The page paths that many sessions really walk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.layout import checkpoint_table
from clickpulse.plans.paths import session_page_paths


def frequent_runs(lists: DataFrame, min_percent: int = 1) -> DataFrame:
    """``(path, length, sessions, share)``: runs of two or more pages in at least ``min_percent`` % of the lists, and in two.

    ``lists`` holds one row for each session: ``(session_id, pages)``.  Paths grow by one page
    at a time.  A path can only be frequent if it is without its first page and without
    its last, so each step pairs neighbouring places where a frequent path starts, and
    reads only what the step before has left.  A list counts once for each path, however
    often it holds it.  The number of frequent paths of one length is at most the mean
    length of a list times ``100 / min_percent``, whatever the number of sessions, so they
    can be broadcast to the places.
    """
    # Places move between tasks in every step, and a number is shorter than a session id.
    entries = (lists.select(F.monotonically_increasing_id().alias("list"), "pages")
               .select("list", "pages", F.posexplode_outer("pages").alias("at", "page")))
    last = F.get("pages", F.col("at") + 1)
    pair = F.when(F.col("at") + 1 < F.size("pages"), F.concat_ws("-", F.col("page").cast("string"), last.cast("string")))
    entries = checkpoint_table(entries.select("list", "at", last.alias("last"), pair.alias("path")))
    total = entries.where(F.coalesce("at", F.lit(0)) == 0).count()
    places = entries.where("path is not null")
    along = Window.partitionBy("list").orderBy("at")
    found: list[DataFrame] = []
    while True:
        counts = places.select("list", "path").distinct().groupBy("path").agg(F.count("*").alias("sessions"))
        frequent = checkpoint_table(counts.where((F.col("sessions") >= 2) & (100 * F.col("sessions") >= min_percent * total)))
        found.append(frequent.select("path", F.lit(len(found) + 2).alias("length"), "sessions", (F.col("sessions") / total).alias("share")))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        starts = places.join(F.broadcast(frequent), "path", "left_semi")
        longer = starts.withColumn("next", F.lead(F.struct("at", "last")).over(along)).where("next.at = at + 1")
        places = checkpoint_table(longer.select("list", "at", "next.last", F.concat_ws("-", "path", "next.last").alias("path")))


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Page paths of any length that at least 1 % of the sessions walk without a detour, to choose funnels from."""
    return frequent_runs(session_page_paths(spark, folder))
