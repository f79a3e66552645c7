"""Orders that were never paid, and a daily report that grows with each day's log file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import null_if_marker
from clickpulse.operators.layout import checkpoint_table
from clickpulse.plans.actions import (
    ID_SEP, NO_LIST, action_day, action_kind, classify_actions, distinct_actions, read_actions, site_actions, strict_action_time)
from clickpulse.session import new_work_dir
from clickpulse.sources.sinks import write_partitioned

# --------------------------------------------------------------------------- abandoned orders


def open_orders(actions: DataFrame) -> DataFrame:
    """Per user and product, the order rows that no payment follows: orders, first_ordered and last_ordered.

    A payment at an order's own time or later closes it.  Only a user's last payment of a
    product matters, so the payments shrink to one row for each two before they meet the orders.
    """
    kind = action_kind()
    listed = F.when(kind == "order", F.col("order_product_ids")).when(kind == "pay", F.col("pay_product_ids"))
    products = F.array_distinct(F.split(null_if_marker(listed, NO_LIST), ID_SEP))
    named = (actions.select("user_id", kind.alias("kind"), strict_action_time().alias("time"), F.explode(products).alias("product_id"))
             .where("time is not null and product_id <> ''"))
    keys = ["user_id", "product_id"]
    paid = named.where("kind = 'pay'").groupBy(*keys).agg(F.max("time").alias("paid"))
    times = named.where("kind = 'order'").groupBy(*keys, "time").agg(F.count("*").alias("n"))
    return (times.join(paid, keys, "left").where("paid is null or time > paid").groupBy(*keys)
            .agg(F.sum("n").alias("orders"), F.min("time").alias("first_ordered"), F.max("time").alias("last_ordered")))


def abandoned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The products that each shop user ordered but hasn't paid for since."""
    return open_orders(site_actions(spark, folder))


# --------------------------------------------------------------------------- daily categories

KINDS = ("click", "order", "pay")


def take_in_log_file(spark: SparkSession, actions: DataFrame, file_day: str, store: str) -> None:
    """Add one day's log file to the category report in ``store``, or replace what it added before.

    ``store/files`` holds what each file says about each day, ``store/report`` their sums.  Late
    rows count on the day they happened, so a file rewrites the report of few earlier days and
    leaves all others.  The file must not have lost all rows of a day since it was taken in last.
    """
    mentions = classify_actions(distinct_actions(actions).withColumn("day", action_day()).where("day is not null"), "day")
    counts = checkpoint_table(mentions.groupBy("day", "category_id").agg(*[F.count_if(F.col("action") == k).alias(f"{k}s") for k in KINDS]))
    write_partitioned(counts.withColumn("file_day", F.lit(file_day)), f"{store}/files", "file_day")
    days = [r.day for r in counts.select("day").distinct().collect()]
    if days:
        # Few days: those of the file's own rows.
        sums = (spark.read.schema("day date, category_id string, clicks long, orders long, pays long, file_day string").parquet(f"{store}/files")
                .where(F.col("day").isin(days)).groupBy("day", "category_id").agg(*[F.sum(f"{k}s").alias(f"{k}s") for k in KINDS]))
        write_partitioned(sums, f"{store}/report", "day")


def read_category_report(spark: SparkSession, store: str) -> DataFrame:
    """Clicks, orders and pays of each category on each day, after all files so far."""
    report = spark.read.schema("category_id string, clicks long, orders long, pays long, day date").parquet(f"{store}/report")
    return report.select("day", "category_id", "clicks", "orders", "pays")


def category_daily_refresh(spark: SparkSession, folder: str, store: str | None = None, file_days: list[str | dt.date] | None = None) -> DataFrame:
    """Clicks, orders and payments per day and category, from one day's log file after the other.

    All files are taken in, or those of ``file_days``, which may have been before.
    """
    store, actions = store or new_work_dir(spark, "category_daily_refresh"), read_actions(spark, folder)
    for day in file_days or sorted(r.action_date for r in actions.select("action_date").distinct().collect()):
        take_in_log_file(spark, actions.where(F.col("action_date") == str(day)), str(day), store)
    return read_category_report(spark, store)
