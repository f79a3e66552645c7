"""What became of every row of the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.actions import action_fault, read_actions
from clickpulse.plans.ads import line_fault, read_ad_lines
from clickpulse.plans.profiles import checked_profiles
from clickpulse.plans.videos import POSITION, read_topic, record_fault
from clickpulse.sources.schemas import ACTION_LOG_FIELDS
from clickpulse.sources.tables import read_table


def outcome_counts(source: str, rows: DataFrame, keys: list[str], fault: Column) -> DataFrame:
    """One row for ``source``: rows_read, repeats, loaded and quarantined, from one pass over ``rows``.

    Rows that agree in ``keys`` are copies.  The load's own test of a row, ``fault``, tells
    whether it is loaded or quarantined.  The counts come from the data, so they stay
    right if tasks run again.
    """
    each = rows.select(*keys, fault.isNull().alias("_valid")).groupBy(*keys).agg(F.count("*").alias("_n"), F.max("_valid").alias("_valid"))
    counts = each.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_read"), F.count("*").alias("_distinct"), F.count_if("_valid").alias("loaded"))
    return counts.select(F.lit(source).alias("source"), "rows_read", (F.col("rows_read") - F.col("_distinct")).alias("repeats"), "loaded",
                         (F.col("_distinct") - F.col("loaded")).alias("quarantined"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For every raw source, how many rows were read, dropped as repeats, loaded and quarantined."""
    profiles = checked_profiles(read_table(spark, folder, "profile_json"))
    return (outcome_counts("visit_actions", read_actions(spark, folder), ACTION_LOG_FIELDS, action_fault())
            .unionByName(outcome_counts("ad_log_lines", read_ad_lines(spark, folder), ["line_no"], line_fault()))
            .unionByName(outcome_counts("video_topic", read_topic(spark, folder), POSITION, record_fault()))
            .unionByName(outcome_counts("profile_json", profiles, ["line_no"], F.col("_reason"))))
