"""Who watches: the table of known users, and users per week and month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import ACTION_TIME_FORMAT, ntz_as_utc, parse_utc
from clickpulse.plans.videos import FIELD_SEP, read_known_users, read_topic, record_users

# --------------------------------------------------------------------------- known users


def save_known_users(users: DataFrame, table: str) -> None:
    """Save ``users`` (user_id, first_seen) as the new table ``table``, in buckets by user.

    There are as many buckets as the session has shuffle partitions.  Joins on the user then
    read the buckets as they lie: only the other side is shuffled.
    """
    buckets = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    users.write.mode("errorifexists").format("parquet").bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(table)


def users_seen(topic: DataFrame) -> DataFrame:
    """Each user of the topic's records with the earliest valid event time, NULL if none is valid.

    Records delivered twice make no difference, and a hot user's records are combined before the shuffle.
    """
    time = parse_utc(F.get(F.split("record_value", FIELD_SEP, -1), 0), ACTION_TIME_FORMAT)
    return record_users(topic).groupBy("user_id").agg(F.min(time).alias("first_seen"))


def with_new_users(known: DataFrame, seen: DataFrame) -> DataFrame:
    """``known`` as it is, and each user of ``seen`` who isn't in it."""
    return known.unionByName(seen.join(known.select("user_id"), "user_id", "left_anti"))


def refresh_known_users(spark: SparkSession, topic: DataFrame, table: str, new_table: str) -> None:
    """Write ``new_table``: the users of ``table`` and those first seen in ``topic``.

    The old version stays until its owner drops it, so a failed run loses nothing.
    """
    save_known_users(with_new_users(spark.table(table), users_seen(topic)), new_table)


def known_users_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The known-users table with the users of the video topic folded in, saved in buckets."""
    first, second = (f"known_users_{uuid.uuid4().hex}" for _ in range(2))
    save_known_users(read_known_users(spark, folder).select("user_id", ntz_as_utc("first_seen").alias("first_seen")), first)
    refresh_known_users(spark, read_topic(spark, folder), first, second)
    return spark.table(second)
