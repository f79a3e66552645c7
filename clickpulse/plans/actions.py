"""Shop-site action logs: typing, category rankings, funnels, sessions, traffic.

Input rows follow the ``_``-separated daily action log: a row is a click when
``click_category_id`` is not ``-1``, otherwise an order when
``order_category_ids`` is not the text ``null``, otherwise a payment when
``pay_category_ids`` is not ``null``.  Order and pay rows name every id of
their comma list.  Exact repeated rows are one action.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.text import null_if_marker, split_fields
from clickpulse.functions.time import ACTION_TIME_FORMAT, parse_utc
from clickpulse.operators.layout import checkpoint_table, rebalance
from clickpulse.operators.ranking import ranked_top_n, sort_global, top_k_per_group, top_n
from clickpulse.sources.schemas import ACTION_LOG_FIELDS, VISIT_ACTIONS
from clickpulse.sources.sinks import preview, write_partitioned
from clickpulse.sources.tables import read_table
from clickpulse.sources.text import scan_delimited, scan_text

ID_SEP = ","
NO_CLICK = "-1"
NO_LIST = "null"


# --------------------------------------------------------------------------- inputs

def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw action log table."""
    return read_table(spark, folder, "visit_actions")


def parse_action_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Split ``_``-separated action log lines into the raw action columns."""
    return scan_delimited(lines, "_", VISIT_ACTIONS, line_col=line_col)


def distinct_actions(raw: DataFrame) -> DataFrame:
    """One row per distinct action row: exact repeats collapse.

    Deduplication keys on every column (a repeat is a whole-row copy); Spark
    removes repeats map-side before the shuffle.
    """
    return raw.select(*ACTION_LOG_FIELDS).dropDuplicates()


def site_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action rows of ``folder``."""
    return distinct_actions(read_actions(spark, folder))


def action_kind() -> Column:
    """``click``, ``order``, ``pay`` or NULL: a row has one kind only."""
    return (F.when(F.col("click_category_id") != NO_CLICK, F.lit("click"))
            .when(F.col("order_category_ids") != NO_LIST, F.lit("order"))
            .when(F.col("pay_category_ids") != NO_LIST, F.lit("pay")))


def classify_actions(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per category mention: ``(category_id, action, *keep)``.

    A click mentions its category; an order or payment mentions every id of
    its list, repeats included, trailing empty items dropped.
    """
    kind = action_kind()
    ids = (F.when(kind == "click", F.array(F.col("click_category_id")))
           .when(kind == "order", split_fields("order_category_ids", ID_SEP))
           .when(kind == "pay", split_fields("pay_category_ids", ID_SEP)))
    return actions.select(*keep, kind.alias("action"), F.explode(ids).alias("category_id"))


def strict_action_time() -> Column:
    """``action_time`` as a UTC instant when it is exactly ``yyyy-MM-dd HH:mm:ss``."""
    return parse_utc("action_time", ACTION_TIME_FORMAT)


def action_day() -> Column:
    """UTC date of a strictly valid ``action_time``; NULL otherwise."""
    return F.when(strict_action_time().isNotNull(), F.to_date(F.substring("action_time", 1, 10)))


# --------------------------------------------------------------------------- typing

def _file_day() -> Column:
    return F.try_to_date(F.col("action_date"), "yyyy-MM-dd")


def action_fault() -> Column:
    """Why a row can't be typed; NULL if it can."""
    return (F.when(F.col("page_id").isNull(), F.lit("page_id missing"))
            .when(F.col("action_time").isNull(), F.lit("action_time missing"))
            .when(strict_action_time().isNull(), F.lit("action_time not yyyy-MM-dd HH:mm:ss"))
            .when(_file_day().isNull(), F.lit("action_date not yyyy-MM-dd")))


def type_actions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed actions and the quarantined rows (with ``reason``).

    Distinct rows whose ``page_id`` is present and whose ``action_time`` and
    ``action_date`` parse strictly are typed; the rest go to quarantine, so
    typed plus quarantined rows are exactly the distinct input rows.
    """
    ts, day = strict_action_time(), _file_day()
    checked = distinct_actions(raw).withColumn("_reason", action_fault())
    good = checked.where(F.col("_reason").isNull()).select(
        day.alias("action_date"),
        "user_id", "session_id", "page_id",
        ts.alias("action_time"),
        null_if_marker("search_keyword", NO_LIST).alias("search_keyword"),
        null_if_marker("click_category_id", NO_CLICK).alias("click_category_id"),
        null_if_marker("click_product_id", NO_CLICK).alias("click_product_id"),
        *[F.when(F.col(c) != NO_LIST, split_fields(c, ID_SEP)).alias(c)
          for c in ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")],
        "city_id")
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def actions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated actions (quarantined rows excluded)."""
    return type_actions(read_actions(spark, folder))[0]


def actions_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action rows that could not be typed, with the reason."""
    return type_actions(read_actions(spark, folder))[1]


def load_actions_table(spark: SparkSession, folder: str, target: str, quarantine_target: str) -> None:
    """Type the action log and write it partitioned by ``action_date``.

    Days present in this load replace their earlier partitions; other days
    are kept.  Quarantined rows land in their own table, partitioned the same
    way, with one row without a reason for each day of the load: it replaces the
    rejects of an earlier load of a day that is clean now.
    """
    raw = read_actions(spark, folder)
    good, bad = type_actions(raw)
    bad = bad.unionByName(raw.select("action_date").distinct(), allowMissingColumns=True)
    write_partitioned(good, target, "action_date")
    write_partitioned(bad, quarantine_target, "action_date")


def write_distinct_actions(spark: SparkSession, folder: str, target: str) -> None:
    """Write the action log without exact repeats, partitioned by ``action_date``.

    A repeat is a whole-row copy, so it carries the same ``action_date``:
    deduplicating each day separately equals deduplicating everything, and a
    daily load can rewrite just its own days (dynamic partition overwrite).
    """
    write_partitioned(site_actions(spark, folder), target, "action_date")


def actions_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Typed actions saved to the checkpoint folder; later use reads the saved copy."""
    return checkpoint_table(actions_load(spark, folder))


def actions_rebalanced(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """The action log, unchanged, spread evenly over ``partitions`` partitions."""
    return rebalance(read_actions(spark, folder), partitions)


def write_rebalanced(spark: SparkSession, folder: str, target: str, partitions: int = 16) -> None:
    """Rewrite the action log as ``partitions`` evenly sized files."""
    actions_rebalanced(spark, folder, partitions).write.mode("errorifexists").parquet(target)


# --------------------------------------------------------------------------- categories

def category_action_counts(actions: DataFrame) -> DataFrame:
    """``(category_id, clicks, orders, pays)``: mentions of each category per kind."""
    return (classify_actions(actions).groupBy("category_id")
            .agg(F.count_if(F.col("action") == "click").alias("clicks"),
                 F.count_if(F.col("action") == "order").alias("orders"),
                 F.count_if(F.col("action") == "pay").alias("pays")))


def hot_order() -> list[Column]:
    """Ranking order of hot categories: clicks, orders, pays descending, then id."""
    return [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]


def rank_hot_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments."""
    return top_n(category_action_counts(distinct_actions(actions)), hot_order(), n)


def hot_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments, then id."""
    return rank_hot_categories(read_actions(spark, folder), n)


def hot_categories_from_text(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The same ranking straight from ``_``-separated action log files in ``folder``."""
    return rank_hot_categories(parse_action_lines(scan_text(spark, folder)), n)


def hot_categories_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` hot categories; prints them to the console as well."""
    ranked = hot_categories(spark, folder, n)
    # At most n rows, computed once for the console and the caller.
    ranked = spark.createDataFrame(ranked.collect(), ranked.schema)
    preview(ranked, n)
    return ranked


def category_action_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, a map from action kind to its mentions (zero kinds left out)."""
    from clickpulse.operators.aggregates import nonzero_map
    counts = category_action_counts(site_actions(spark, folder))
    return counts.select("category_id", nonzero_map(
        {"click": F.col("clicks"), "order": F.col("orders"), "pay": F.col("pays")}).alias("actions"))


def _top_within_hot(actions: DataFrame, item: str, n: int, k: int) -> DataFrame:
    """The ``k`` values of ``item`` most clicked in each of the top ``n`` categories.

    Mentions are counted once per category and item; both the ranking of the
    categories and the items within them come from those counts.  The top list has
    at most ``n`` rows, so its broadcast is bounded by the parameter, not by the data.
    """
    counted = classify_actions(actions, item).groupBy("category_id", item).agg(
        *[F.count_if(F.col("action") == kind).alias(f"{kind}s") for kind in ("click", "order", "pay")])
    totals = counted.groupBy("category_id").agg(*[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")])
    top = top_n(totals, hot_order(), n).select("category_id")
    clicked = counted.where("clicks > 0").join(F.broadcast(top), "category_id", "left_semi").select("category_id", item, "clicks")
    return top_k_per_group(clicked, ["category_id"], [F.desc("clicks"), F.asc(item)], k)


def top_sessions_per_category(spark: SparkSession, folder: str, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, the ``k`` sessions that clicked it most."""
    return _top_within_hot(site_actions(spark, folder), "session_id", n, k)


def category_product_top(spark: SparkSession, folder: str, n: int = 10, k: int = 3) -> DataFrame:
    """For each of the top ``n`` categories, its ``k`` most clicked products (ties by product id)."""
    actions = site_actions(spark, folder).withColumnRenamed("click_product_id", "product_id")
    return _top_within_hot(actions, "product_id", n, k)


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, distinct sessions that clicked, ordered and paid for it."""
    mentions = classify_actions(site_actions(spark, folder), "session_id")
    per_session = mentions.select("category_id", "action", "session_id").distinct()
    return (per_session.groupBy("category_id")
            .agg(F.count_if(F.col("action") == "click").alias("click_sessions"),
                 F.count_if(F.col("action") == "order").alias("order_sessions"),
                 F.count_if(F.col("action") == "pay").alias("pay_sessions")))


def city_category_top(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked categories in each city."""
    clicks = (site_actions(spark, folder)
              .where(F.col("click_category_id") != NO_CLICK)
              .groupBy("city_id", F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    return top_k_per_group(clicks, ["city_id"], [F.desc("clicks"), F.asc("category_id")], k)


# --------------------------------------------------------------------------- sessions and days

def session_table(actions: DataFrame) -> DataFrame:
    """One row per session: owner, time span, and counts by kind (from distinct rows)."""
    ts = strict_action_time()
    kind = action_kind()
    return (actions.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min(ts).alias("start_time"),
                 F.max(ts).alias("end_time"),
                 F.count(F.lit(1)).alias("actions"),
                 F.count_if(kind == "click").alias("clicks"),
                 F.count_if(kind == "order").alias("orders"),
                 F.count_if(kind == "pay").alias("pays"),
                 F.count_distinct("page_id").alias("pages"))
            .withColumn("duration_s", F.unix_seconds("end_time") - F.unix_seconds("start_time"))
            .select("session_id", "user_id", "start_time", "end_time", "duration_s", "actions",
                    "clicks", "orders", "pays", "pages"))


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session table: owner, start, end, duration, actions and counts by kind."""
    return session_table(site_actions(spark, folder))


def write_session_table(spark: SparkSession, folder: str, target: str) -> None:
    """Write the session table as Parquet."""
    session_stats(spark, folder).write.mode("errorifexists").parquet(target)


def sessions_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with its action count, longest first, then by id."""
    counts = (site_actions(spark, folder)
              .groupBy("session_id").agg(F.count(F.lit(1)).alias("actions")))
    return sort_global(counts, [F.desc("actions"), F.asc("session_id")])


def approx_session_duration_quantiles(spark: SparkSession, folder: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of session duration (seconds).

    ``percentile_approx`` merges fixed-size sketches per partition; its rank
    error is about ``n / accuracy``.
    """
    d = session_stats(spark, folder).where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return d.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


def _active_counts(rows: DataFrame, key: str) -> DataFrame:
    """Distinct users, distinct sessions and rows per ``key``.

    Rows are first reduced to one per ``(key, user, session)`` with a partial
    aggregate, so the expansion Spark uses for two distinct counts runs over
    that much smaller table instead of every action.
    """
    per_session = rows.groupBy(key, "user_id", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy(key).agg(F.count_distinct("user_id").alias("users"),
                                        F.count_distinct("session_id").alias("sessions"),
                                        F.sum("_n").alias("actions"))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, distinct sessions and actions per UTC day of ``action_time``."""
    d = (site_actions(spark, folder)
         .select(action_day().alias("day"), "user_id", "session_id").where(F.col("day").isNotNull()))
    return _active_counts(d, "day")


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each first active day are active again on each day after it.

    A user's days are collected once, map-side first, so a hot user costs no more than
    a few; repeated rows don't matter and need no deduplication.
    """
    days = (read_actions(spark, folder).select("user_id", action_day().alias("day"))
            .where("user_id is not null and day is not null")
            .groupBy("user_id").agg(F.collect_set("day").alias("days")))
    counts = (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("users")))
    # All users of a cohort are active on its day 0.
    everyone = F.first("users").over(Window.partitionBy("cohort_day").orderBy("day_no"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))


def hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and sessions and actions per UTC hour of day of strictly valid action times."""
    d = (site_actions(spark, folder)
         .where(strict_action_time().isNotNull())
         .select(F.substring("action_time", 12, 2).alias("hour"), "user_id", "session_id"))
    return _active_counts(d, "hour")


def late_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows filed in a later day's log than the day they happened, by file day and delay."""
    d = site_actions(spark, folder).select(
        F.try_to_date(F.col("action_date"), "yyyy-MM-dd").alias("action_date"), action_day().alias("day"))
    lag = F.datediff("action_date", "day")
    return (d.where(lag > 0).groupBy("action_date", lag.cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def sql_view_daily_sessions(spark: SparkSession, folder: str, view: str = "actions") -> DataFrame:
    """Distinct sessions per log day, answered by SQL over the view ``actions``."""
    read_actions(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT action_date, count(DISTINCT session_id) AS sessions
        FROM {view}
        GROUP BY action_date""")


# --------------------------------------------------------------------------- search

def _normalize_keyword_batch(s: pd.Series) -> pd.Series:
    """NFKC, lower case, runs of any Unicode white space to one space, trimmed."""
    return s.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFKC", v).lower().split()))


# Declared non-deterministic only so the optimizer keeps it where it is written:
# above the per-raw-keyword aggregate, never pushed down to run once per row.
normalized_keyword = F.pandas_udf(_normalize_keyword_batch, T.StringType()).asNondeterministic()


def search_keyword_top(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most searched keywords after Unicode NFKC, lower case and space folding.

    Searches are first counted per raw keyword text with a normal aggregate,
    so the Python normalizer sees each distinct raw text once instead of every
    row; the normalized counts are then summed.
    """
    searches = (site_actions(spark, folder)
                .where(F.col("search_keyword") != NO_LIST)
                .groupBy("search_keyword").agg(F.count(F.lit(1)).alias("n")))
    normalized = (searches.select(normalized_keyword("search_keyword").alias("keyword"), "n")
                  .where(F.col("keyword") != "")
                  .groupBy("keyword").agg(F.sum("n").alias("searches")))
    return ranked_top_n(normalized, [F.desc("searches"), F.asc("keyword")], n)
