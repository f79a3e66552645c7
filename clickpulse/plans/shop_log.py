"""The daily shop report straight from raw action log files.

A line is 13 fields joined by ``_``.  One pass over the files counts everything the
report needs into a small saved table: mentions by category and session, and the lines that
aren't made of 13 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ranking import ranked_top_n, top_k_per_group
from clickpulse.plans.actions import classify_actions, hot_order
from clickpulse.session import new_work_dir
from clickpulse.sources.schemas import ACTION_LOG_FIELDS

FIELD_SEP = "_"
KINDS = ("click", "order", "pay")


def count_shop_log(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Read the log files at ``path`` once and save what the report needs at ``target``.

    Rows hold the clicks, orders and pays of a category in a session, or a malformed
    ``line`` and nothing else.  Equal lines count once.  LF, CR and CRLF end a line.
    """
    lines = spark.read.text(path).distinct().withColumn("fields", F.split("value", FIELD_SEP, -1))
    whole = F.size("fields") == len(ACTION_LOG_FIELDS)
    actions = lines.select(*[F.when(whole, F.get("fields", i)).alias(name) for i, name in enumerate(ACTION_LOG_FIELDS)],
                           F.when(~whole, F.col("value")).alias("line"))
    # A malformed line mentions one category without a name, so it comes through the same pass.
    mentions = classify_actions(actions.fillna({"click_category_id": ""}), "session_id", "line")
    counted = mentions.groupBy("category_id", "session_id", "line").agg(*[F.count_if(F.col("action") == k).alias(f"{k}s") for k in KINDS])
    counted.write.mode("errorifexists").parquet(target)
    return spark.read.schema(counted.schema).parquet(target)


def malformed_lines(counted: DataFrame) -> DataFrame:
    """The distinct lines that were left out, each with its number of fields."""
    return counted.where("line is not null").select("line", F.size(F.split("line", FIELD_SEP, -1)).alias("fields"))


def rank_shop_log(counted: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """The ``n`` hottest categories with the ``k`` sessions that clicked each most.

    A category without clicks gives one row without a session.
    """
    counts = counted.where("line is null")
    top = ranked_top_n(counts.groupBy("category_id").agg(*[F.sum(f"{kind}s").alias(f"{kind}s") for kind in KINDS]), hot_order(), n, "category_rank")
    # The top list has n rows at most.
    clicked = counts.where("clicks > 0").join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
    sessions = top_k_per_group(clicked.select("category_id", "session_id", F.col("clicks").alias("session_clicks")), ["category_id"],
                               [F.desc("session_clicks"), F.asc("session_id")], k, "session_rank")
    return top.join(sessions, "category_id", "left").select(
        "category_rank", "category_id", "clicks", "orders", "pays", "session_id", "session_clicks", "session_rank")


def shop_log_report(spark: SparkSession, folder: str, malformed_target: str | None = None, n: int = 10, k: int = 10) -> DataFrame:
    """Hot categories and their top sessions from the log files in ``folder``; malformed lines are written to ``malformed_target``."""
    base = new_work_dir(spark, "shop_log_report")
    counted = count_shop_log(spark, folder, f"{base}/counts")
    malformed_lines(counted).write.mode("errorifexists").parquet(malformed_target or f"{base}/malformed")
    return rank_shop_log(counted, n, k)
